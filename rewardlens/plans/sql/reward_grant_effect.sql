WITH firsts AS (
    SELECT referrer_id, referral_id, updated_at + INTERVAL 7 DAY AS checked_at
    FROM current_referrals
    WHERE referrer_id IS NOT NULL AND updated_at IS NOT NULL AND user_referral_status_id IN (FROM successful_ids)
    QUALIFY row_number() OVER (PARTITION BY referrer_id ORDER BY updated_at, referral_id) = 1
), followed AS (
    SELECT homeclub, strftime(at_home(checked_at), '%Y-%m') AS checked_in,
           EXISTS (FROM grant_log WHERE user_referral_id = f.referral_id AND is_reward_granted
                   AND created_at <= checked_at) AS prompt,
           EXISTS (FROM current_referrals r WHERE r.referrer_id = f.referrer_id AND referral_at > checked_at
                   AND referral_at <= checked_at + INTERVAL 90 DAY)::INT AS came_back
    FROM firsts f LEFT JOIN current_members ON user_id = referrer_id
    WHERE checked_at + INTERVAL 90 DAY <= TIMESTAMP '2024-06-01'
), comparable AS (
    SELECT *, avg(if(prompt, NULL, came_back)) OVER cell AS usual FROM followed
    WINDOW cell AS (PARTITION BY homeclub, checked_in)
    QUALIFY bool_or(prompt) OVER cell AND NOT bool_and(prompt) OVER cell
)
SELECT homeclub, count(*) FILTER (prompt) AS rewarded, count(*) FILTER (NOT prompt) AS unrewarded,
       avg(came_back) FILTER (prompt) AS rewarded_rate, avg(usual) FILTER (prompt) AS expected_rate
FROM comparable GROUP BY homeclub
