WITH closed AS (
    SELECT referral_id FROM current_referrals c
    WHERE updated_at < TIMESTAMP '2024-01-01'
      AND user_referral_status_id IN (SELECT id FROM statuses WHERE description IN ('Berhasil', 'Tidak Berhasil'))
      AND NOT EXISTS (FROM grant_log WHERE user_referral_id = referral_id AND created_at >= TIMESTAMP '2024-01-01')
      AND NOT EXISTS (FROM referrals r JOIN payments USING (transaction_id)
                      WHERE r.referral_id = c.referral_id AND transaction_at >= TIMESTAMP '2024-01-01')
), keyed AS (
    SELECT 'user_referrals' AS table_name, as_text(referral_id) AS key_value FROM user_referrals
    UNION ALL SELECT 'user_referral_logs', as_text(user_referral_id) FROM user_referral_logs
), claimed AS (
    SELECT DISTINCT transaction_id, if(referral_id IN (FROM closed), 'archive', 'active') AS store FROM referrals
), placed AS (
    SELECT if(key_value IN (FROM closed), 'archive', 'active') AS store, * FROM keyed
    UNION ALL
    SELECT coalesce(store, 'active'), 'paid_transactions', key_value
    FROM (SELECT as_text(transaction_id) AS key_value FROM paid_transactions)
    LEFT JOIN claimed ON transaction_id = key_value
)
SELECT store, table_name, key_value, count(*) AS stored_rows FROM placed GROUP BY ALL
