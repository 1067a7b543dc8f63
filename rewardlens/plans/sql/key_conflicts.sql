WITH versions (table_name, key_value, raw, cleaned) AS (
    SELECT 'user_referrals', as_text(referral_id), r::VARCHAR,
           row(as_time(referral_at), as_time(updated_at), as_text(referral_source), as_text(referrer_id),
               as_text(referee_id), as_text(referee_name), as_text(referee_phone),
               as_integer(user_referral_status_id), as_integer(referral_reward_id),
               as_text(transaction_id))::VARCHAR
    FROM user_referrals r
    UNION ALL
    SELECT 'user_logs', as_text(user_id), m::VARCHAR,
           row(as_text(name), as_text(phone_number), as_text(homeclub),
               as_date(membership_expired_date), as_flag(is_deleted))::VARCHAR
    FROM (SELECT * EXCLUDE (id) FROM user_logs) m
    UNION ALL
    SELECT 'paid_transactions', as_text(transaction_id), p::VARCHAR,
           row(as_text(transaction_status), as_time(transaction_at), as_text(transaction_location),
               as_text(transaction_type), as_text(timezone_transaction))::VARCHAR
    FROM paid_transactions p
    UNION ALL
    SELECT 'user_referral_statuses', (as_integer(id))::VARCHAR, s::VARCHAR, row(as_text(description))::VARCHAR
    FROM user_referral_statuses s
    UNION ALL
    SELECT 'referral_rewards', (as_integer(id))::VARCHAR, w::VARCHAR, row(as_text(reward_value))::VARCHAR
    FROM referral_rewards w
)
SELECT table_name, key_value,
       count(*) AS raw_rows, count(DISTINCT raw) AS raw_versions, count(DISTINCT cleaned) AS clean_versions
FROM versions
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING raw_versions > 1
