WITH RECURSIVE ties AS (
    SELECT * FROM (
        SELECT user_id AS person_id, digits_of(phone_number) AS phone FROM member_log
        UNION
        SELECT referee_id, digits_of(referee_phone) FROM referrals
    )
    WHERE person_id IS NOT NULL AND phone IS NOT NULL
),
neighbours AS (SELECT DISTINCT a.person_id, b.person_id AS other FROM ties a JOIN ties b USING (phone)),
connected AS (
    SELECT * FROM neighbours
    UNION
    SELECT c.person_id, n.other FROM connected c JOIN neighbours n ON n.person_id = c.other
)
SELECT c.person_id, min(other) AS cluster_id,
       count(DISTINCT other) AS cluster_size, count(DISTINCT phone) AS cluster_phones
FROM connected c JOIN ties t ON t.person_id = c.other
GROUP BY ALL
HAVING cluster_size > 1
