SELECT * REPLACE (as_integer(user_referral_status_id) AS user_referral_status_id,
                  as_integer(referral_reward_id) AS referral_reward_id)
FROM user_referrals
