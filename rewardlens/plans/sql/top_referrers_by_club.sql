WITH scores AS (
    SELECT referrer_id,
           count(*) FILTER (user_referral_status_id IN (FROM successful_ids)) AS successful,
           count(*) AS referrals
    FROM current_referrals
    WHERE referrer_id IS NOT NULL
    GROUP BY referrer_id
)
SELECT homeclub,
       (row_number() OVER (PARTITION BY homeclub ORDER BY successful DESC, referrer_id))::INTEGER AS place,
       referrer_id, name AS referrer_name, successful, referrals
FROM scores LEFT JOIN current_members ON user_id = referrer_id
WHERE successful > 0
QUALIFY place <= 10
