WITH needed (relation, key_value) AS (
    SELECT 'referrer', as_text(referrer_id) FROM user_referrals
    UNION ALL SELECT 'status', (as_integer(user_referral_status_id))::VARCHAR FROM user_referrals
    UNION ALL SELECT 'reward', (as_integer(referral_reward_id))::VARCHAR FROM user_referrals
    UNION ALL SELECT 'payment', as_text(transaction_id) FROM user_referrals
    UNION ALL SELECT 'lead', as_text(referee_id) FROM user_referrals WHERE as_text(referral_source) = 'Lead'
    UNION ALL SELECT 'log_referral', as_text(user_referral_id) FROM user_referral_logs
    UNION ALL SELECT 'unclaimed_payment', as_text(transaction_id) FROM paid_transactions
),
held (relation, key_value) AS (
    SELECT 'referrer', user_id FROM members
    UNION SELECT 'status', id::VARCHAR FROM statuses
    UNION SELECT 'reward', id::VARCHAR FROM rewards
    UNION SELECT 'payment', transaction_id FROM payments
    UNION SELECT 'lead', lead_id FROM leads
    UNION SELECT 'log_referral', referral_id FROM referrals
    UNION SELECT 'unclaimed_payment', transaction_id FROM referrals
)
SELECT relation, key_value, count(*) AS orphan_rows
FROM needed ANTI JOIN held USING (relation, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
