SELECT referral_status, referral_source, count(*) AS enriched_rows, sum(reward_value)::BIGINT AS reward_days
FROM enriched
GROUP BY ALL
