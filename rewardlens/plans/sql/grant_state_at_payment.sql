WITH paid AS (
    SELECT referral_id, transaction_id, min(paid_at) AS paid_at
    FROM current_referrals JOIN paid_rows USING (transaction_id)
    GROUP BY ALL
),
logs AS (SELECT * FROM grant_log WHERE is_reward_granted IS NOT NULL),
looked_up AS (
    SELECT *, (SELECT max(created_at) FROM logs WHERE user_referral_id = referral_id AND created_at <= paid_at)
              AS logged_at
    FROM paid
)
SELECT *,
       (SELECT bool_and(is_reward_granted) FROM logs
        WHERE user_referral_id = referral_id AND created_at = logged_at) AS granted_at_payment,
       (SELECT min(created_at) FROM logs
        WHERE user_referral_id = referral_id AND is_reward_granted AND created_at > paid_at) AS next_grant_at
FROM looked_up
