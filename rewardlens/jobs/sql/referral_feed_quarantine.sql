SELECT file_name, line_no,
       CASE
           WHEN trim(line_text, ' ') = '' THEN 'blank'
           WHEN field_count IS NULL THEN 'bad_quoting'
           WHEN field_count < 11 THEN 'too_few_fields'
           WHEN field_count > 11 THEN 'too_many_fields'
           WHEN as_text(referral_id) IS NULL THEN 'missing_id'
           WHEN as_time(referral_at) IS NULL OR as_time(updated_at) IS NULL THEN 'bad_time'
       END AS reason,
       line_text
FROM feed_fields
WHERE reason IS NOT NULL
