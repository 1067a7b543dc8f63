SELECT r.*, p.* EXCLUDE (transaction_id, timezone_transaction)
FROM referrals r LEFT JOIN payments p USING (transaction_id)
