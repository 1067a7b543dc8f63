current_referrals AS (
    SELECT *, at_home(referral_at)::DATE AS referral_day, strftime(referral_day, '%Y-%m') AS referral_month
    FROM referrals
    WHERE referral_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY referral_id
        ORDER BY updated_at DESC NULLS LAST, referral_at, referral_source, referrer_id, referee_id,
                 referee_name, referee_phone, user_referral_status_id, referral_reward_id, transaction_id
    ) = 1
),
current_members AS (
    SELECT * FROM member_log WHERE user_id IS NOT NULL QUALIFY id = max(id) OVER (PARTITION BY user_id)
),
paid_rows AS (
    SELECT transaction_id, transaction_at AS paid_at
    FROM payments
    WHERE transaction_status = 'Paid' AND transaction_at IS NOT NULL
),
successful_ids AS (SELECT id FROM statuses WHERE description = 'Berhasil'),
links AS (SELECT DISTINCT referrer_id, referee_id FROM current_referrals WHERE referrer_id <> referee_id),
people AS (SELECT referrer_id AS person_id FROM links UNION SELECT referee_id FROM links),
sponsors AS (
    SELECT person_id,
           (SELECT referrer_id FROM current_referrals
            WHERE referee_id = person_id AND referrer_id <> person_id
            ORDER BY referral_at, referral_id LIMIT 1) AS sponsor_id
    FROM people
),
raw_cells AS (
    SELECT 'user_referrals' AS table_name, *
    FROM user_referrals UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'user_referral_logs', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM user_referral_logs)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'user_logs', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM user_logs) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'user_referral_statuses', *
    FROM user_referral_statuses UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'referral_rewards', *
    FROM referral_rewards UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'paid_transactions', *
    FROM paid_transactions UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'lead_log', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM lead_log) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
)
