SELECT 'user_referrals' AS table_name, count(*) AS row_count FROM referrals
UNION ALL SELECT 'user_referral_logs', count(*) FROM latest_logs
UNION ALL SELECT 'user_logs', count(*) FROM members
UNION ALL SELECT 'user_referral_statuses', count(*) FROM statuses
UNION ALL SELECT 'referral_rewards', count(*) FROM rewards
UNION ALL SELECT 'paid_transactions', count(*) FROM payments
UNION ALL SELECT 'lead_log', count(*) FROM leads
