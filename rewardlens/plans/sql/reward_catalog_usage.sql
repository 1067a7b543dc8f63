SELECT DISTINCT id AS reward_id, reward_text, days AS reward_days,
       (SELECT count(DISTINCT referral_id) FROM referrals WHERE referral_reward_id = id) AS referrals,
       days * (SELECT count(DISTINCT referral_id) FROM referrals WHERE referral_reward_id = id) AS total_days
FROM rewards
