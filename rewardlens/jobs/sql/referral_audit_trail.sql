WITH events (referral_id, rank, kind, event_at, detail) AS (
    SELECT referral_id, 1, 'lead', created_at, source_category
    FROM referrals JOIN lead_rows ON lead_id = referee_id
    WHERE referral_source = 'Lead'
    UNION
    SELECT referral_id, 2, 'referred', referral_at, referral_source FROM referrals
    UNION
    SELECT referral_id, 3, 'payment', transaction_at, transaction_status
    FROM referrals JOIN payments USING (transaction_id)
    UNION
    SELECT referral_id, 4, 'status', updated_at, description
    FROM referrals LEFT JOIN statuses ON id = user_referral_status_id
    UNION
    SELECT user_referral_id, 5, 'grant', created_at, is_reward_granted::VARCHAR
    FROM grant_log SEMI JOIN referrals ON referral_id = user_referral_id
)
SELECT referral_id,
       row_number() OVER (PARTITION BY referral_id ORDER BY event_at, rank, detail) AS event_no,
       kind, event_at, detail
FROM events
WHERE referral_id IS NOT NULL
