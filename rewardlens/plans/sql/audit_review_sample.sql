SELECT *,
       (row_number() OVER (stratum ORDER BY sha256(referral_id)))::INTEGER AS pick_no,
       count(*) OVER stratum AS stratum_size,
       stratum_size / least(stratum_size, 20) AS weight
FROM (
    SELECT DISTINCT referrer_homeclub, is_business_logic_valid, referral_id
    FROM report
    WHERE referral_id IS NOT NULL
)
WINDOW stratum AS (PARTITION BY referrer_homeclub, is_business_logic_valid)
QUALIFY pick_no <= 20
