WITH first_referrals AS (
    FROM current_referrals
    WHERE referee_id <> referrer_id
    QUALIFY row_number() OVER (PARTITION BY referee_id ORDER BY referral_at, referral_id) = 1
),
followed AS (
    SELECT referral_month, referral_source,
           EXISTS (FROM current_members WHERE user_id = r.referee_id) AS has_joined,
           EXISTS (FROM current_members
                   WHERE user_id = r.referee_id AND is_deleted IS NOT TRUE
                     AND membership_expired_date > (SELECT day FROM audit_day)) AS is_active,
           EXISTS (FROM links WHERE links.referrer_id = r.referee_id) AS has_referred
    FROM first_referrals r
)
SELECT referral_month, referral_source,
       count(*) AS referees,
       count(*) FILTER (has_joined) AS joined,
       count(*) FILTER (is_active) AS active,
       count(*) FILTER (has_referred) AS referring
FROM followed
GROUP BY ALL
