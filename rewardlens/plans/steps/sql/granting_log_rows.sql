SELECT id, as_text(user_referral_id) AS user_referral_id, as_time(created_at) AS created_at
FROM user_referral_logs
WHERE as_flag(is_reward_granted)
