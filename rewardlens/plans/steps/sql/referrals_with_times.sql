SELECT * REPLACE (as_time(referral_at) AS referral_at, as_time(updated_at) AS updated_at) FROM user_referrals
