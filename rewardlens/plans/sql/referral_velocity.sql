SELECT referral_id, referrer_id, referral_at,
       count(*) OVER (referrer RANGE INTERVAL 1 HOUR PRECEDING) AS referrals_1h,
       count(*) OVER (referrer RANGE INTERVAL 24 HOURS PRECEDING) AS referrals_24h
FROM current_referrals
WHERE referrer_id IS NOT NULL AND referral_at IS NOT NULL
WINDOW referrer AS (PARTITION BY referrer_id ORDER BY referral_at)
QUALIFY referrals_1h >= 5
