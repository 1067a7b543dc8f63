SELECT * FROM unlabelled_payments
