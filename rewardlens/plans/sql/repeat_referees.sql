SELECT referral_id, phone_digits,
       lag(referral_id) OVER phone AS previous_referral_id,
       (epoch_us(referral_at) - epoch_us(lag(referral_at) OVER phone)) // 1000000 AS gap_seconds,
       (row_number() OVER phone)::INTEGER AS times_referred,
       (referrer_id = lag(referrer_id) OVER phone) IS TRUE AS same_referrer,
       (referee_id <> lag(referee_id) OVER phone) IS TRUE AS new_identity
FROM (SELECT *, digits_of(referee_phone) AS phone_digits FROM current_referrals)
WHERE referral_at IS NOT NULL AND phone_digits IS NOT NULL
WINDOW phone AS (PARTITION BY phone_digits ORDER BY referral_at, referral_id)
QUALIFY times_referred > 1
