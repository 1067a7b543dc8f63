WITH attributed AS (
    SELECT referral_id, referee_id AS lead_id,
           (SELECT source_category FROM leads l WHERE l.lead_id = referee_id) AS first_category,
           (SELECT source_category FROM lead_rows l WHERE l.lead_id = referee_id AND created_at <= referral_at
            ORDER BY created_at DESC, id DESC LIMIT 1) AS category_at_referral,
           (SELECT count(*) FROM lead_rows l WHERE l.lead_id = referee_id AND created_at <= referral_at)
               AS touches
    FROM current_referrals
    WHERE referral_source = 'Lead'
)
SELECT *, (first_category <> category_at_referral) IS TRUE AS changed FROM attributed
