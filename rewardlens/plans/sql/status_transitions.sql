WITH states AS (
    SELECT referral_id, updated_at, min(user_referral_status_id) AS status_id
    FROM referrals
    WHERE referral_id IS NOT NULL AND updated_at IS NOT NULL AND user_referral_status_id IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT * FROM states
    QUALIFY status_id IS DISTINCT FROM lag(status_id) OVER (PARTITION BY referral_id ORDER BY updated_at)
),
moves AS (
    SELECT status_id AS from_status_id,
           lead(status_id) OVER history AS to_status_id,
           (epoch_us(lead(updated_at) OVER history) - epoch_us(updated_at)) / 3600e6 AS hours
    FROM changes
    WINDOW history AS (PARTITION BY referral_id ORDER BY updated_at)
)
SELECT from_status_id, to_status_id, count(*) AS moves, avg(hours) AS mean_hours
FROM moves
WHERE to_status_id IS NOT NULL
GROUP BY ALL
