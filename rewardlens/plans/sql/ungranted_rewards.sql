WITH carried AS (
    SELECT referral_id, max(days) AS reward_days
    FROM referrals JOIN rewards ON id = referral_reward_id
    WHERE referral_id IS NOT NULL AND days > 0
    GROUP BY ALL
)
SELECT referral_id, reward_days,
       CASE
           WHEN NOT EXISTS (FROM grant_log WHERE user_referral_id = referral_id) THEN 'no_log'
           WHEN NOT EXISTS (FROM grant_log WHERE user_referral_id = referral_id AND is_reward_granted)
               THEN 'never_granted'
           WHEN EXISTS (FROM latest_logs WHERE user_referral_id = referral_id AND is_reward_granted)
               THEN 'disputed'
           ELSE 'revoked'
       END AS state,
       (SELECT max(created_at) FROM grant_log WHERE user_referral_id = referral_id) AS last_logged_at
FROM carried
WHERE NOT EXISTS (FROM grant_log WHERE user_referral_id = referral_id)
   OR EXISTS (FROM latest_logs WHERE user_referral_id = referral_id AND is_reward_granted IS NOT TRUE)
