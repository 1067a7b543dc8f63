WITH base AS (SELECT * EXCLUDE (referral_day, referral_month) FROM current_referrals),
accepted AS (
    SELECT as_text(f.referral_id) AS id, as_time(f.referral_at) AS made, as_time(f.updated_at) AS updated,
           as_text(referral_source), as_text(referrer_id), as_text(referee_id), as_text(referee_name),
           as_text(referee_phone), as_integer(user_referral_status_id), as_integer(referral_reward_id),
           as_text(transaction_id), file_name, line_no
    FROM feed_fields f
    WHERE field_count = 11 AND id IS NOT NULL AND made IS NOT NULL AND updated IS NOT NULL
),
merged AS (
    FROM (SELECT *, NULL::VARCHAR AS file_name, NULL::BIGINT AS line_no FROM base UNION ALL FROM accepted)
    QUALIFY row_number() OVER (
        PARTITION BY referral_id
        ORDER BY updated_at DESC NULLS LAST, referral_at, referral_source, referrer_id, referee_id,
                 referee_name, referee_phone, user_referral_status_id, referral_reward_id, transaction_id,
                 file_name NULLS FIRST, line_no
    ) = 1
),
first_report AS (
    WITH user_referrals AS (SELECT COLUMNS(*)::VARCHAR FROM base), {shared} FROM outcomes
),
last_report AS (
    WITH user_referrals AS (SELECT COLUMNS(*)::VARCHAR FROM merged), {shared} FROM outcomes
)
SELECT referral_id,
       CASE WHEN a.outcome IS NULL THEN 'new' WHEN line_no IS NULL THEN 'unchanged' ELSE 'updated' END AS change,
       file_name, line_no, a.outcome AS outcome_before, z.outcome AS outcome_after
FROM merged LEFT JOIN first_report a USING (referral_id) JOIN last_report z USING (referral_id)
