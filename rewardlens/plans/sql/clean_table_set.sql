SELECT * FROM (VALUES
    ('user_referrals', (SELECT count(*) FROM user_referrals),
        (SELECT count(*) FROM referrals), (SELECT count(*) FROM referrals)),
    ('user_referral_logs', (SELECT count(*) FROM user_referral_logs),
        (SELECT count(DISTINCT first_id) FROM grant_log), (SELECT count(*) FROM latest_logs)),
    ('user_logs', (SELECT count(*) FROM user_logs),
        (SELECT count(*) FROM members), (SELECT count(*) FROM members)),
    ('user_referral_statuses', (SELECT count(*) FROM user_referral_statuses),
        (SELECT count(*) FROM statuses), (SELECT count(*) FROM statuses)),
    ('referral_rewards', (SELECT count(*) FROM referral_rewards),
        (SELECT count(*) FROM rewards), (SELECT count(*) FROM rewards)),
    ('paid_transactions', (SELECT count(*) FROM paid_transactions),
        (SELECT count(*) FROM payments), (SELECT count(*) FROM payments)),
    ('lead_log', (SELECT count(*) FROM lead_log),
        (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM lead_log)), (SELECT count(*) FROM leads))
) AS counts (table_name, raw_rows, distinct_rows, cleaned_rows)
