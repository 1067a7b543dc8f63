SELECT referral_id, referral_source, source_category AS lead_source_category,
       CASE referral_source
           WHEN 'User Sign Up' THEN 'Online'
           WHEN 'Draft Transaction' THEN 'Offline'
           ELSE source_category
       END AS referral_source_category
FROM referrals LEFT JOIN leads ON lead_id = referee_id AND referral_source = 'Lead'
