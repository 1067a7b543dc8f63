SELECT table_name, column_name,
       CASE
           WHEN as_text(value) IS NULL THEN CASE
               WHEN table_name || '.' || column_name IN (
                   'user_referrals.referral_id', 'user_referral_logs.user_referral_id', 'user_logs.user_id',
                   'paid_transactions.transaction_id', 'lead_log.lead_id')
               THEN 'missing_key' END
           WHEN ends_with(column_name, '_at') AND as_time(value) IS NULL THEN 'bad_time'
           WHEN ends_with(column_name, '_date') AND as_date(value) IS NULL THEN 'bad_date'
           WHEN starts_with(column_name, 'is_') AND as_flag(value) IS NULL THEN 'bad_flag'
           WHEN column_name IN ('user_referral_status_id', 'referral_reward_id') AND as_integer(value) IS NULL
               THEN 'bad_integer'
           WHEN column_name = 'timezone_transaction' AND as_text(value) NOT IN (FROM known_zones)
               THEN 'unknown_zone'
       END AS reason,
       as_text(value) AS bad_value,
       count(*) AS failed_rows
FROM raw_cells
GROUP BY 1, 2, 3, 4
HAVING reason IS NOT NULL
