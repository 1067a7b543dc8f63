WITH dated AS (
    SELECT homeclub, referrer_id, referral_day AS day
    FROM current_referrals LEFT JOIN current_members ON user_id = referrer_id
    WHERE referral_at IS NOT NULL
),
calendar AS (
    SELECT DISTINCT homeclub,
           unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM dated))::DATE AS referral_day
    FROM (SELECT DISTINCT homeclub FROM dated)
)
SELECT c.homeclub, referral_day,
       count(*) FILTER (day = referral_day) AS referrals,
       count(*) FILTER (day > referral_day - 7) AS referrals_7d,
       count(DISTINCT referrer_id) AS referrers_28d
FROM calendar c
LEFT JOIN dated d ON d.homeclub IS NOT DISTINCT FROM c.homeclub AND day BETWEEN referral_day - 27 AND referral_day
GROUP BY ALL
