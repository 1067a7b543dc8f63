distinct_referrals AS (SELECT DISTINCT * FROM user_referrals),
referrals AS (
    SELECT as_text(referral_id) AS referral_id,
           as_time(referral_at) AS referral_at,
           as_time(updated_at) AS updated_at,
           as_text(referral_source) AS referral_source,
           as_text(referrer_id) AS referrer_id,
           as_text(referee_id) AS referee_id,
           as_text(referee_name) AS referee_name,
           as_text(referee_phone) AS referee_phone,
           as_integer(user_referral_status_id) AS user_referral_status_id,
           as_integer(referral_reward_id) AS referral_reward_id,
           as_text(transaction_id) AS transaction_id
    FROM distinct_referrals
),
-- One row per id; first_id is the smallest id with the same raw content.
grant_log AS (
    SELECT id,
           min(id) OVER (PARTITION BY g.user_referral_id, g.created_at, g.is_reward_granted) AS first_id,
           as_text(user_referral_id) AS user_referral_id,
           as_time(created_at) AS created_at,
           as_flag(is_reward_granted) AS is_reward_granted
    FROM (SELECT DISTINCT * FROM user_referral_logs) g
),
latest_logs AS (
    SELECT id, user_referral_id, created_at, is_reward_granted
    FROM grant_log
    WHERE id = first_id
    QUALIFY created_at IS NOT DISTINCT FROM max(created_at) OVER (PARTITION BY user_referral_id)
),
member_log AS (
    SELECT id,
           min(id) OVER (PARTITION BY m.user_id, m.name, m.phone_number, m.homeclub,
                                      m.membership_expired_date, m.is_deleted) AS first_id,
           as_text(user_id) AS user_id,
           as_text(name) AS name,
           as_text(phone_number) AS phone_number,
           upper(as_text(homeclub)) AS homeclub,
           as_date(membership_expired_date) AS membership_expired_date,
           as_flag(is_deleted) AS is_deleted
    FROM (SELECT DISTINCT * FROM user_logs) m
),
members AS (SELECT * EXCLUDE (first_id) FROM member_log WHERE id = first_id),
statuses AS (
    SELECT as_integer(id) AS id, as_text(description) AS description
    FROM (SELECT DISTINCT * FROM user_referral_statuses)
),
rewards AS (
    SELECT as_integer(id) AS id,
           as_text(reward_value) AS reward_text,
           TRY_CAST(regexp_extract(reward_value, '^ *([+-]?\d+)(\.\d*)? +days', 1) AS INTEGER) AS days
    FROM (SELECT DISTINCT * FROM referral_rewards)
),
known_zones AS (SELECT name FROM pg_timezone_names()),
unlabelled_payments AS (
    SELECT as_text(transaction_id) AS transaction_id,
           as_text(transaction_status) AS transaction_status,
           as_time(transaction_at) AS transaction_at,
           as_text(transaction_location) AS transaction_location,
           as_text(transaction_type) AS transaction_type,
           as_text(timezone_transaction) AS timezone_transaction
    FROM (SELECT DISTINCT * FROM paid_transactions)
),
payments AS (
    SELECT p.* REPLACE (in_title_case(transaction_status) AS transaction_status,
                        in_title_case(transaction_type) AS transaction_type),
           timezone(z.name, timezone('UTC', transaction_at)) AS transaction_at_local
    FROM unlabelled_payments p LEFT JOIN known_zones z ON z.name = p.timezone_transaction
),
lead_rows AS (
    SELECT DISTINCT id,
           as_text(lead_id) AS lead_id,
           as_text(source_category) AS source_category,
           as_time(created_at) AS created_at
    FROM lead_log
),
leads AS (SELECT * FROM lead_rows QUALIFY id = min(id) OVER (PARTITION BY lead_id))
