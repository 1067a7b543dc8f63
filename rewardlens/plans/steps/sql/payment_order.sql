SELECT referral_id, at_home(referral_at) AS referral_at_local, transaction_at_local,
       transaction_at_local > referral_at_local AS paid_after,
       transaction_at_local < referral_at_local AS paid_before
FROM referrals LEFT JOIN payments USING (transaction_id)
