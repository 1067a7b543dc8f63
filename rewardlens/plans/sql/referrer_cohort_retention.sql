WITH dated AS (
    SELECT referrer_id, referral_day, min(referral_day) OVER (PARTITION BY referrer_id) AS first_day
    FROM current_referrals
    WHERE referrer_id IS NOT NULL AND referral_at IS NOT NULL
),
months AS (
    SELECT strftime(first_day, '%Y-%m') AS cohort_month,
           date_diff('month', first_day, referral_day)::INTEGER AS months_since,
           count(DISTINCT referrer_id) AS active_referrers,
           count(*) AS referrals
    FROM dated
    GROUP BY ALL
)
SELECT m.*, c.active_referrers AS cohort_size, m.active_referrers / c.active_referrers AS retention
FROM months m JOIN months c ON c.cohort_month = m.cohort_month AND c.months_since = 0
