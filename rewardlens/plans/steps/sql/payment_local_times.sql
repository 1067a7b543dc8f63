SELECT transaction_id, transaction_at, timezone_transaction, transaction_at_local FROM payments
