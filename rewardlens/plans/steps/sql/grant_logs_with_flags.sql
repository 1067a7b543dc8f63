SELECT * REPLACE (as_flag(is_reward_granted) AS is_reward_granted) FROM user_referral_logs
