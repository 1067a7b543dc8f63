SELECT r.*, days AS reward_value FROM referrals r LEFT JOIN rewards ON id = referral_reward_id
