WITH observations AS (
    SELECT user_referral_id AS referral_id, created_at, bool_and(is_reward_granted) AS granted
    FROM grant_log
    WHERE created_at IS NOT NULL AND is_reward_granted IS NOT NULL
    GROUP BY ALL
),
moves AS (
    FROM observations
    QUALIFY granted <> lag(granted, 1, false) OVER (PARTITION BY referral_id ORDER BY created_at)
),
worth AS (SELECT id, max(days) AS days FROM rewards WHERE days > 0 GROUP BY id),
months AS (
    SELECT homeclub, strftime(at_home(created_at), '%Y-%m') AS ledger_month,
           sum(if(granted, days, 0))::BIGINT AS granted_days,
           sum(if(granted, 0, days))::BIGINT AS revoked_days
    FROM moves
    JOIN current_referrals USING (referral_id)
    JOIN worth ON worth.id = referral_reward_id
    LEFT JOIN current_members ON user_id = referrer_id
    GROUP BY ALL
)
SELECT *,
       (sum(granted_days - revoked_days) OVER (PARTITION BY homeclub ORDER BY ledger_month))::BIGINT
           AS standing_days
FROM months
