feed_lines AS (
    SELECT file_name, line_no, line_text,
           CASE WHEN regexp_full_match(',' || line_text, '(,("([^"\\]|\\.)*"|[^,"]*))+') THEN list_transform(
               regexp_extract_all(',' || line_text, ',("([^"\\]|\\.)*"|[^,"]*)', 1),
               lambda f: nullif(if(f[1] = '"', regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f), '')
           ) END AS fields
    FROM referral_feed
    WHERE line_no > 1
),
feed_fields AS (
    SELECT file_name, line_no, line_text, len(fields)::INTEGER AS field_count,
           fields[1] AS referral_id, fields[2] AS referral_at, fields[3] AS updated_at,
           fields[4] AS referral_source, fields[5] AS referrer_id, fields[6] AS referee_id,
           fields[7] AS referee_name, fields[8] AS referee_phone, fields[9] AS user_referral_status_id,
           fields[10] AS referral_reward_id, fields[11] AS transaction_id
    FROM feed_lines
),
sound_lines AS (
    SELECT * EXCLUDE (file_name, line_no, line_text, field_count) FROM feed_fields WHERE field_count = 11
)
