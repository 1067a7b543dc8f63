SELECT referral_id, referral_status, reward_value, transaction_id, transaction_status,
       referral_at_local, transaction_at_local, is_reward_granted
FROM flagged
WHERE earned
