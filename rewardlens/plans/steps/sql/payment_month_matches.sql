SELECT referral_id, at_home(referral_at) AS referral_at_local, transaction_at_local,
       month(transaction_at_local) = month(referral_at_local) AS same_month
FROM referrals LEFT JOIN payments USING (transaction_id)
