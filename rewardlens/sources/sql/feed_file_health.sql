SELECT file_name,
       bool_or(line_no = 1 AND replace(line_text, '"', '') =
           'referral_id,referral_at,updated_at,referral_source,referrer_id,referee_id,referee_name,'
           || 'referee_phone,user_referral_status_id,referral_reward_id,transaction_id') AS header_ok,
       max(line_no) - count(*) AS missing_lines,
       count(*) FILTER (line_no > 1) AS data_lines,
       count(*) FILTER (line_no > 1 AND (
           field_count IS DISTINCT FROM 11 OR as_text(referral_id) IS NULL
           OR as_time(referral_at) IS NULL OR as_time(updated_at) IS NULL)) AS rejected_lines
FROM referral_feed LEFT JOIN (SELECT * EXCLUDE (line_text) FROM feed_fields) USING (file_name, line_no)
GROUP BY file_name
