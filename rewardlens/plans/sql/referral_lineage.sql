WITH RECURSIVE lineage AS (
    SELECT person_id, person_id AS root_id, 0 AS generation FROM sponsors WHERE sponsor_id IS NULL
    UNION ALL
    SELECT s.person_id, root_id, generation + 1 FROM sponsors s JOIN lineage l ON l.person_id = s.sponsor_id
)
SELECT person_id, sponsor_id, root_id, generation FROM sponsors LEFT JOIN lineage USING (person_id)
