WITH pairs AS (
    SELECT DISTINCT referral_id, transaction_id, referral_at, transaction_at, timezone_transaction,
           transaction_at_local AS paid, at_home(referral_at) AS referred
    FROM referrals JOIN payments USING (transaction_id)
    WHERE referral_id IS NOT NULL AND referral_at IS NOT NULL AND transaction_at_local IS NOT NULL
)
SELECT * EXCLUDE (paid, referred),
       ['before', 'equal', 'after'][2 + sign(epoch_us(transaction_at) - epoch_us(referral_at))] AS true_order,
       ['before', 'equal', 'after'][2 + sign(epoch_us(paid) - epoch_us(referred))] AS clock_order,
       month(paid) = month(referred) AND year(paid) <> year(referred) AS year_ignored
FROM pairs
WHERE true_order <> clock_order OR year_ignored
