WITH RECURSIVE rooted AS (
    SELECT * FROM sponsors WHERE sponsor_id IS NULL
    UNION ALL
    SELECT s.* FROM sponsors s JOIN rooted r ON r.person_id = s.sponsor_id
),
above AS (
    SELECT sponsor_id AS person_id, 1 AS steps FROM rooted WHERE sponsor_id IS NOT NULL
    UNION ALL
    SELECT sponsor_id, steps + 1 FROM above JOIN sponsors USING (person_id) WHERE sponsor_id IS NOT NULL
)
SELECT person_id, count(*) FILTER (steps = 1) AS direct_referees, count(*) AS downline, max(steps) AS depth
FROM above
GROUP BY ALL
