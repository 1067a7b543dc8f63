WITH observations AS (
    SELECT user_referral_id AS referral_id, created_at, bool_and(is_reward_granted) AS granted
    FROM grant_log
    WHERE user_referral_id IS NOT NULL AND created_at IS NOT NULL AND is_reward_granted IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT *, granted IS DISTINCT FROM lag(granted) OVER (PARTITION BY referral_id ORDER BY created_at) AS starts
    FROM observations
),
numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY referral_id ORDER BY created_at)::INTEGER AS period_no
    FROM changes
)
SELECT referral_id, period_no, granted,
       min(created_at) AS started_at,
       lead(min(created_at)) OVER (PARTITION BY referral_id ORDER BY period_no) AS ended_at,
       count(*) AS observations
FROM numbered
GROUP BY referral_id, period_no, granted
