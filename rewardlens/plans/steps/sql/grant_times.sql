SELECT referral_id, is_reward_granted, if(is_reward_granted, at_home(created_at), NULL) AS reward_granted_at
FROM referrals LEFT JOIN latest_logs ON user_referral_id = referral_id
