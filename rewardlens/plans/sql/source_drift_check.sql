WITH cells AS (
    SELECT 'user_referrals' AS table_name, column_name, value, as_time(updated_at) AS dated
    FROM user_referrals UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (referral_source, user_referral_status_id, referral_reward_id))
    UNION ALL
    SELECT 'user_referral_logs', 'is_reward_granted', is_reward_granted, as_time(created_at)
    FROM user_referral_logs
    UNION ALL
    SELECT 'lead_log', 'source_category', source_category, as_time(created_at) FROM lead_log
    UNION ALL
    SELECT 'paid_transactions', column_name, value, as_time(transaction_at)
    FROM paid_transactions UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (transaction_status, transaction_type, timezone_transaction))
), labels AS (
    SELECT table_name, column_name, as_text(value) AS label, strftime(at_home(dated), '%Y-%m') AS own_month
    FROM cells WHERE dated IS NOT NULL
), compared AS (
    SELECT table_name, column_name, data_month,
           count(*) FILTER (own_month = data_month) AS here, count(*) FILTER (own_month < data_month) AS earlier,
           sum(here) OVER one AS row_count, nullif(sum(earlier) OVER one, 0) AS baseline
    FROM (SELECT DISTINCT table_name, column_name, own_month AS data_month FROM labels)
    JOIN labels USING (table_name, column_name)
    GROUP BY table_name, column_name, data_month, label
    WINDOW one AS (PARTITION BY table_name, column_name, data_month)
)
SELECT table_name, column_name, data_month, row_count::BIGINT AS row_count,
       sum(abs(here * baseline - earlier * row_count)) / (2 * row_count * baseline) AS distance,
       if(baseline IS NULL, NULL, count(*) FILTER (here > 0 AND earlier = 0)) AS new_values,
       (100 * sum(abs(here * baseline - earlier * row_count)) > 6 * row_count * baseline) IS TRUE AS alarm
FROM compared GROUP BY table_name, column_name, data_month, row_count, baseline
