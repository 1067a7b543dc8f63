WITH RECURSIVE shares AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY referee_id) AS share FROM links
),
size AS (SELECT count(*) AS n FROM people),
scores AS (
    SELECT 0 AS step, person_id, 1 / (FROM size) AS influence FROM people
    UNION ALL
    SELECT step + 1, person_id,
           0.15::DOUBLE / (FROM size) + 0.85::DOUBLE * (
               coalesce(received, 0)
               + coalesce((SELECT sum(influence) FROM scores ANTI JOIN links ON referee_id = person_id), 0)
                 / (FROM size))
    FROM scores LEFT JOIN (
        SELECT referrer_id AS person_id, sum(influence * share) AS received
        FROM scores JOIN shares ON referee_id = person_id
        GROUP BY referrer_id
    ) USING (person_id)
    WHERE step < 15
)
SELECT person_id, influence, (SELECT count(*) FROM links WHERE referrer_id = person_id) AS direct_referees
FROM scores
WHERE step = 15
