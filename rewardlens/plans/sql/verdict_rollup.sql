SELECT CASE grouping(referrer_homeclub, referral_source_category, referral_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'category' WHEN 3 THEN 'club' ELSE 'total'
       END AS level,
       referrer_homeclub, referral_source_category, referral_month,
       count(*) AS report_rows,
       count(DISTINCT referral_id) AS referrals,
       count(*) FILTER (is_business_logic_valid) AS valid_rows,
       count(*) FILTER (NOT is_business_logic_valid) AS invalid_rows,
       count(*) FILTER (is_business_logic_valid IS NULL) AS undecided_rows,
       coalesce(sum(num_reward_days) FILTER (NOT is_business_logic_valid AND num_reward_days > 0), 0)::BIGINT
           AS invalid_days
FROM (SELECT *, strftime(referral_at, '%Y-%m') AS referral_month FROM report)
GROUP BY ROLLUP (referrer_homeclub, referral_source_category, referral_month)
HAVING count(*) > 0
