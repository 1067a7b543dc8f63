WITH if_granted AS (
    SELECT referral_id, reward_value, granted IS TRUE AS stands,
           (positive_days AND successful AND has_transaction AND paid AND "new" AND after_referral
            AND same_month AND membership_active AND not_deleted) IS TRUE AS would_earn,
           NOT would_earn AND NOT no_reward_due
               AND (reward_without_success OR reward_without_transaction OR paid_without_reward
                    OR success_without_reward OR payment_before_referral) AS would_fail
    FROM flagged
    WHERE referral_id IS NOT NULL
),
actions AS (
    SELECT referral_id, max(reward_value) AS reward_days,
           CASE WHEN bool_or(NOT stands) AND bool_and(would_earn) THEN 'grant'
                WHEN bool_or(stands) AND bool_and(would_fail) THEN 'revoke' END AS action
    FROM if_granted
    GROUP BY referral_id
)
SELECT referral_id, action,
       (SELECT coalesce(max(id), 0) FROM grant_log) + row_number() OVER (ORDER BY referral_id) AS log_id,
       greatest(
           (SELECT day::TIMESTAMP FROM audit_day),
           (SELECT max(created_at) + INTERVAL 1 SECOND FROM grant_log WHERE user_referral_id = referral_id)
       ) AS created_at,
       reward_days
FROM actions
WHERE action IS NOT NULL
