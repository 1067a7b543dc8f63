WITH followed AS (
    SELECT strftime(at_home(created_at), '%Y-%m') AS lead_month, source_category,
           EXISTS (FROM current_referrals WHERE referee_id = lead_id) AS was_referred,
           EXISTS (FROM current_referrals WHERE referee_id = lead_id AND referral_source = 'Lead')
               AS was_credited,
           EXISTS (FROM current_referrals JOIN successful_ids s ON s.id = user_referral_status_id
                   WHERE referee_id = lead_id) AS succeeded
    FROM leads
    WHERE lead_id IS NOT NULL
)
SELECT lead_month, source_category,
       count(*) AS leads,
       count(*) FILTER (was_referred) AS referred,
       count(*) FILTER (was_referred AND NOT was_credited) AS uncredited,
       count(*) FILTER (succeeded) AS successful
FROM followed
GROUP BY ALL
