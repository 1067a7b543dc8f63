SELECT id, user_referral_id, created_at,
       max(created_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water,
       (epoch_us(high_water) - epoch_us(created_at)) // 1000000 AS late_seconds
FROM grant_log
WHERE created_at IS NOT NULL
QUALIFY high_water > created_at + INTERVAL 1 HOUR
