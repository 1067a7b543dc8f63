SELECT referral_id, referral_at, updated_at,
       at_home(referral_at) AS referral_at_local, at_home(updated_at) AS updated_at_local
FROM referrals
