WITH proposed AS (
    SELECT 'one_clock' AS rule_change, * REPLACE (
        at_home(transaction_at) > referral_at_local AS after_referral,
        month(at_home(transaction_at)) = month(referral_at_local) AS same_month,
        (at_home(transaction_at) < referral_at_local) IS TRUE AS payment_before_referral)
    FROM flagged
    UNION ALL
    SELECT 'same_year', * REPLACE (
        same_month AND year(transaction_at_local) = year(referral_at_local) AS same_month)
    FROM flagged
    UNION ALL
    SELECT 'member_when_referred', * REPLACE (
        membership_expired_date > referral_at_local::DATE AS membership_active)
    FROM flagged
    UNION ALL
    SELECT 'rejections_first', * FROM flagged
),
judged_again AS (
    SELECT rule_change, referral_id, verdict,
           no_reward_due OR (positive_days AND successful AND has_transaction AND paid AND "new"
               AND after_referral AND same_month AND membership_active AND not_deleted AND granted)
               AS accepts,
           reward_without_success OR reward_without_transaction OR success_without_reward
               OR (reward_value IS NULL AND has_transaction AND paid AND after_referral)
               OR payment_before_referral OR reward_not_granted AS rejects,
           CASE WHEN rejects AND rule_change = 'rejections_first' THEN false
                WHEN accepts THEN true
                WHEN rejects THEN false END AS new_verdict
    FROM proposed
)
SELECT rule_change, verdict, new_verdict,
       count(*) AS report_rows, count(DISTINCT referral_id) AS referrals
FROM judged_again
WHERE verdict IS DISTINCT FROM new_verdict
GROUP BY ALL
