SELECT r.*, name AS referrer_name, phone_number AS referrer_phone_number, homeclub AS referrer_homeclub,
       membership_expired_date, is_deleted
FROM referrals r LEFT JOIN members ON user_id = referrer_id
