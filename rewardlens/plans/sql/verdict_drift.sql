WITH earlier_referrals AS (
    SELECT * FROM user_referrals WHERE (as_time(updated_at) >= TIMESTAMP '2024-03-01') IS NOT TRUE
),
earlier_logs AS (
    SELECT * FROM user_referral_logs WHERE (as_time(created_at) >= TIMESTAMP '2024-03-01') IS NOT TRUE
),
earlier_payments AS (
    SELECT * FROM paid_transactions WHERE (as_time(transaction_at) >= TIMESTAMP '2024-03-01') IS NOT TRUE
),
earlier_outcomes AS (
    WITH audit_day AS (SELECT DATE '2024-03-01' AS day),
    user_referrals AS (FROM earlier_referrals),
    user_referral_logs AS (FROM earlier_logs),
    paid_transactions AS (FROM earlier_payments),
    {shared}
    SELECT * FROM outcomes
)
SELECT referral_id, coalesce(e.outcome, 'absent') AS outcome_then, o.outcome AS outcome_now
FROM outcomes o LEFT JOIN earlier_outcomes e USING (referral_id)
WHERE outcome_then <> outcome_now
