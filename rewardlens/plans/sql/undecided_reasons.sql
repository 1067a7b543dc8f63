WITH undecided AS (
    SELECT row_number() OVER () AS row_no, positive_days, successful, has_transaction, paid, "new",
           after_referral, same_month, membership_active, not_deleted, granted
    FROM flagged
    WHERE verdict IS NULL
),
unmet AS (
    SELECT *, count(*) OVER (PARTITION BY row_no) AS causes
    FROM undecided UNPIVOT INCLUDE NULLS (met FOR condition_name IN (* EXCLUDE (row_no)))
    WHERE met IS NOT TRUE
)
SELECT condition_name, if(met IS NULL, 'unknown', 'failed') AS state,
       count(*) AS report_rows, count(*) FILTER (causes = 1) AS sole_cause_rows
FROM unmet
GROUP BY ALL
