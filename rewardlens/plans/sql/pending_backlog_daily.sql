WITH spans AS (
    SELECT referral_source, referral_day AS opened_on,
           CASE WHEN updated_at IS NOT NULL
                 AND NOT EXISTS (FROM statuses WHERE id = user_referral_status_id AND description = 'Menunggu')
                THEN greatest(at_home(updated_at)::DATE, referral_day) END AS closed_on
    FROM current_referrals
    WHERE referral_at IS NOT NULL
),
calendar AS (
    SELECT referral_source,
           unnest((SELECT generate_series(min(opened_on), max(greatest(opened_on, closed_on)), INTERVAL 1 DAY)
                   FROM spans))::DATE AS backlog_day
    FROM (SELECT DISTINCT referral_source FROM spans)
)
SELECT c.referral_source, backlog_day,
       count(*) FILTER (opened_on = backlog_day) AS opened,
       count(*) FILTER (closed_on = backlog_day) AS closed,
       count(*) FILTER (opened_on <= backlog_day AND (closed_on <= backlog_day) IS NOT TRUE) AS backlog
FROM calendar c JOIN spans s ON s.referral_source IS NOT DISTINCT FROM c.referral_source
GROUP BY ALL
