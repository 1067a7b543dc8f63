SELECT transaction_id, transaction_status, transaction_type FROM payments
