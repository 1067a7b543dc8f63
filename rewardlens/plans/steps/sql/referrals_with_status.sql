SELECT r.*, description AS referral_status FROM referrals r LEFT JOIN statuses ON id = user_referral_status_id
