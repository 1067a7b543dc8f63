WITH claims AS (
    SELECT referrer_id, referral_id, max(num_reward_days) AS days,
           count(*) FILTER (is_business_logic_valid) = count(*) AS owed,
           count(*) FILTER (NOT is_business_logic_valid) = count(*) AS refused
    FROM report
    WHERE referrer_id IS NOT NULL AND referral_id IS NOT NULL AND num_reward_days > 0
    GROUP BY ALL
)
SELECT referrer_id, count(*) AS claims,
       sum(if(owed, days, 0))::BIGINT AS owed_days,
       sum(if(refused, days, 0))::BIGINT AS refused_days,
       sum(if(owed OR refused, 0, days))::BIGINT AS review_days
FROM claims
GROUP BY ALL
