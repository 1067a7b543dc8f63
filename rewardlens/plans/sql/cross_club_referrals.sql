WITH first_paid AS (
    SELECT DISTINCT ON (transaction_id) transaction_id, upper(transaction_location) AS paid_club
    FROM payments
    WHERE transaction_status = 'Paid' AND transaction_at IS NOT NULL
    ORDER BY transaction_at, paid_club
)
SELECT homeclub, paid_club, count(*) AS referrals,
       sum((SELECT greatest(max(days), 0) FROM rewards w WHERE w.id = referral_reward_id))::BIGINT
           AS reward_days
FROM current_referrals
JOIN first_paid USING (transaction_id)
LEFT JOIN current_members ON user_id = referrer_id
WHERE user_referral_status_id IN (FROM successful_ids)
GROUP BY homeclub, paid_club
