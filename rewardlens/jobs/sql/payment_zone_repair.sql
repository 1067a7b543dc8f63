WITH placed AS (
    SELECT *, as_text(transaction_id) AS id, upper(as_text(transaction_location)) AS place,
           as_text(timezone_transaction) AS old_zone
    FROM paid_transactions
),
zones AS (
    SELECT place, old_zone AS new_zone
    FROM placed
    WHERE id IS NOT NULL AND old_zone IN (FROM known_zones)
    GROUP BY place, old_zone
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY count(DISTINCT id) DESC, old_zone) = 1
),
marked AS (
    SELECT *, (old_zone IN (FROM known_zones)) IS NOT TRUE AS faulty FROM placed LEFT JOIN zones USING (place)
),
afterwards AS (
    WITH paid_transactions AS (
        SELECT * REPLACE (if(faulty, new_zone, timezone_transaction) AS timezone_transaction) FROM marked
    ), {shared}
    FROM outcomes
),
changed AS (
    SELECT transaction_id AS id, count(DISTINCT referral_id) AS referrals
    FROM referrals JOIN outcomes a USING (referral_id) JOIN afterwards z USING (referral_id)
    WHERE a.outcome <> z.outcome
    GROUP BY transaction_id
)
SELECT id AS transaction_id, place, old_zone, new_zone,
       timezone(new_zone, timezone('UTC', as_time(transaction_at))) AS transaction_at_local,
       coalesce(referrals, 0) AS outcomes_changed
FROM marked LEFT JOIN changed USING (id)
WHERE faulty
