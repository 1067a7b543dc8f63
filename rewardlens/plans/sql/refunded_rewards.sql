WITH refunds AS (
    SELECT transaction_id, max(transaction_at) AS refunded_at
    FROM payments
    WHERE transaction_status = 'Refunded' AND transaction_at IS NOT NULL
    GROUP BY ALL
)
SELECT referral_id, referrer_id, transaction_id,
       (SELECT max(days) FROM rewards WHERE id = referral_reward_id) AS reward_days,
       (SELECT min(created_at) FROM grant_log
        WHERE user_referral_id = referral_id AND is_reward_granted) AS first_granted_at,
       refunded_at
FROM current_referrals r JOIN refunds USING (transaction_id)
WHERE EXISTS (FROM rewards WHERE id = referral_reward_id AND days > 0)
  AND EXISTS (FROM latest_logs WHERE user_referral_id = referral_id AND is_reward_granted)
  AND NOT EXISTS (FROM paid_rows p WHERE p.transaction_id = r.transaction_id AND paid_at > refunded_at)
