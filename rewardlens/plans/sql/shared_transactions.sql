SELECT referral_id, transaction_id, referrer_id,
       (row_number() OVER (payment ORDER BY referral_at, referral_id))::INTEGER AS claim_no,
       first(referral_id) OVER (payment ORDER BY referral_at, referral_id) AS first_referral_id,
       count(*) OVER payment AS claims,
       count(DISTINCT referrer_id) OVER payment AS referrers
FROM current_referrals SEMI JOIN payments USING (transaction_id)
WINDOW payment AS (PARTITION BY transaction_id)
QUALIFY claims > 1
