WITH staged AS (
    SELECT referral_month, referral_source,
           EXISTS (FROM payments p WHERE p.transaction_id = r.transaction_id) AS has_payment,
           EXISTS (FROM paid_rows p WHERE p.transaction_id = r.transaction_id) AS is_paid,
           EXISTS (FROM successful_ids WHERE id = user_referral_status_id) AS is_successful,
           EXISTS (FROM grant_log WHERE user_referral_id = referral_id AND is_reward_granted) AS is_granted
    FROM current_referrals r
)
SELECT referral_month, referral_source,
       count(*) AS referrals,
       count(*) FILTER (has_payment) AS with_payment,
       count(*) FILTER (is_paid) AS paid,
       count(*) FILTER (is_paid AND is_successful) AS successful,
       count(*) FILTER (is_paid AND is_successful AND is_granted) AS granted,
       granted / referrals AS grant_rate
FROM staged
GROUP BY referral_month, referral_source
