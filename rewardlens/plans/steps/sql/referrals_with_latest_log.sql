SELECT r.*, is_reward_granted, at_home(created_at) AS reward_granted_at_local
FROM referrals r LEFT JOIN latest_logs ON user_referral_id = referral_id
