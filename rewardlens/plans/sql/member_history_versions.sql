WITH changes AS (
    SELECT *,
           (name, phone_number, homeclub, membership_expired_date, is_deleted) AS profile,
           profile IS DISTINCT FROM lag(profile) OVER by_id OR lag(id) OVER by_id IS NULL AS starts
    FROM member_log
    WHERE user_id IS NOT NULL
    WINDOW by_id AS (PARTITION BY user_id ORDER BY id)
),
numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY user_id ORDER BY id)::INTEGER AS version_no FROM changes
)
SELECT user_id, version_no,
       min(id) AS from_id,
       lead(min(id)) OVER (PARTITION BY user_id ORDER BY version_no) AS to_id,
       to_id IS NULL AS is_current,
       count(*) AS log_rows,
       name, phone_number, homeclub, membership_expired_date, is_deleted
FROM numbered
GROUP BY user_id, version_no, name, phone_number, homeclub, membership_expired_date, is_deleted
