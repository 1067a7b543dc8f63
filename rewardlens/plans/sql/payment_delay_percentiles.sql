WITH delays AS (
    SELECT referral_id, referral_month, referral_source,
           min(epoch_us(paid_at) - epoch_us(referral_at)) / 3600e6 AS hours
    FROM current_referrals JOIN paid_rows USING (transaction_id)
    WHERE paid_at >= referral_at
    GROUP BY ALL
)
SELECT referral_month, referral_source, count(*) AS referrals, avg(hours) AS mean_hours,
       quantile_cont(hours, 0.5) AS p50_hours,
       quantile_cont(hours, 0.9) AS p90_hours,
       quantile_cont(hours, 0.99) AS p99_hours
FROM delays
GROUP BY ALL
