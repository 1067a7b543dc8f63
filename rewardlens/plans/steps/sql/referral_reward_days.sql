SELECT as_text(referral_id) AS referral_id, as_integer(referral_reward_id) AS referral_reward_id,
       reward_text, days AS reward_days
FROM user_referrals LEFT JOIN (SELECT DISTINCT * FROM rewards) ON id = as_integer(referral_reward_id)
