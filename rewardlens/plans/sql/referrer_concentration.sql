SELECT referrer_id, referrals,
       row_number() OVER busiest_first AS place,
       (sum(referrals) OVER busiest_first)::BIGINT AS cumulative_referrals,
       cumulative_referrals / sum(referrals) OVER () AS cumulative_share,
       (1 + 10 * (place - 1) // count(*) OVER ())::INTEGER AS decile
FROM (SELECT referrer_id, count(*) AS referrals FROM current_referrals WHERE referrer_id IS NOT NULL GROUP BY ALL)
WINDOW busiest_first AS (ORDER BY referrals DESC, referrer_id)
