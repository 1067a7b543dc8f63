WITH newest_referrals AS (
    SELECT COLUMNS(* EXCLUDE (referral_day, referral_month))::VARCHAR FROM current_referrals
),
newest_members AS (SELECT * FROM user_logs WHERE id IN (SELECT id FROM current_members)),
current_outcomes AS (
    WITH user_referrals AS (FROM newest_referrals), user_logs AS (FROM newest_members), {shared}
    SELECT * FROM outcomes
)
SELECT referral_id, o.outcome AS audited_outcome, c.outcome AS current_outcome
FROM outcomes o JOIN current_outcomes c USING (referral_id)
WHERE o.outcome <> c.outcome
