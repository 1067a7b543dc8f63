SELECT r.*, source_category AS lead_source_category
FROM referrals r LEFT JOIN leads ON lead_id = referee_id AND referral_source = 'Lead'
