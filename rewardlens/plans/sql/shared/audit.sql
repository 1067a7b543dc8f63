enriched AS (
    SELECT r.*,
           g.is_reward_granted,
           m.name AS referrer_name,
           m.phone_number AS referrer_phone_number,
           m.homeclub AS referrer_homeclub,
           m.membership_expired_date,
           m.is_deleted,
           s.description AS referral_status,
           w.days AS reward_value,
           p.transaction_status,
           p.transaction_at,
           p.transaction_location,
           p.transaction_type,
           CASE WHEN r.referral_source = 'Lead' THEN l.source_category END AS lead_source_category,
           at_home(r.referral_at) AS referral_at_local,
           p.transaction_at_local,
           at_home(r.updated_at) AS updated_at_local,
           at_home(g.created_at) AS reward_granted_at_local
    FROM referrals r
    LEFT JOIN leads l ON l.lead_id = r.referee_id
    LEFT JOIN latest_logs g ON g.user_referral_id = r.referral_id
    LEFT JOIN payments p ON p.transaction_id = r.transaction_id
    LEFT JOIN members m ON m.user_id = r.referrer_id
    LEFT JOIN statuses s ON s.id = r.user_referral_status_id
    LEFT JOIN rewards w ON w.id = r.referral_reward_id
),
tested AS (
    SELECT *,
           reward_value > 0 AS positive_days,
           referral_status = 'Berhasil' AS successful,
           transaction_id IS NOT NULL AS has_transaction,
           transaction_status = 'Paid' AS paid,
           transaction_type = 'New' AS "new",
           transaction_at_local > referral_at_local AS after_referral,
           month(transaction_at_local) = month(referral_at_local) AS same_month,
           membership_expired_date > (SELECT day FROM audit_day) AS membership_active,
           NOT is_deleted AS not_deleted,
           is_reward_granted AS granted
    FROM enriched
),
flagged AS (
    SELECT *,
           (positive_days AND successful AND has_transaction AND paid AND "new" AND after_referral
            AND same_month AND membership_active AND not_deleted AND granted) IS TRUE AS earned,
           (reward_value IS NULL AND referral_status IN ('Menunggu', 'Tidak Berhasil')) IS TRUE
               AS no_reward_due,
           (positive_days AND NOT successful) IS TRUE AS reward_without_success,
           (positive_days AND NOT has_transaction) IS TRUE AS reward_without_transaction,
           (reward_value IS NULL AND has_transaction AND paid AND after_referral) IS TRUE
               AS paid_without_reward,
           (successful AND coalesce(reward_value, 0) = 0) IS TRUE AS success_without_reward,
           (transaction_at_local < referral_at_local) IS TRUE AS payment_before_referral,
           (positive_days AND granted IS NOT TRUE) IS TRUE AS reward_not_granted,
           reward_without_success OR reward_without_transaction OR paid_without_reward
               OR success_without_reward OR payment_before_referral OR reward_not_granted AS rejected,
           CASE WHEN earned OR no_reward_due THEN true WHEN rejected THEN false END AS verdict
    FROM tested
),
report AS (
    SELECT referral_id, referral_source,
           CASE referral_source
               WHEN 'User Sign Up' THEN 'Online'
               WHEN 'Draft Transaction' THEN 'Offline'
               ELSE lead_source_category
           END AS referral_source_category,
           referral_at_local AS referral_at,
           referrer_id, referrer_name, referrer_phone_number, referrer_homeclub,
           referee_id, referee_name, referee_phone, referral_status,
           reward_value AS num_reward_days,
           transaction_id, transaction_status,
           transaction_at_local AS transaction_at,
           transaction_location, transaction_type,
           updated_at_local AS updated_at,
           if(granted, reward_granted_at_local, NULL) AS reward_granted_at,
           verdict AS is_business_logic_valid
    FROM flagged
),
outcomes AS (
    SELECT referral_id,
           count(*) FILTER (is_business_logic_valid) AS valid_rows,
           count(*) FILTER (NOT is_business_logic_valid) AS invalid_rows,
           count(*) FILTER (is_business_logic_valid IS NULL) AS undecided_rows,
           CASE count(*)
               WHEN valid_rows THEN 'valid'
               WHEN invalid_rows THEN 'invalid'
               WHEN undecided_rows THEN 'undecided'
               ELSE 'conflict'
           END AS outcome,
           max(num_reward_days) AS reward_days
    FROM report
    WHERE referral_id IS NOT NULL
    GROUP BY referral_id
)
