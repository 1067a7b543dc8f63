SELECT referral_id, referrer_id,
       max(reward_value) AS reward_days, max(membership_expired_date) AS lapses_on
FROM flagged
WHERE earned
GROUP BY ALL
HAVING lapses_on <= (FROM audit_day) + 30
