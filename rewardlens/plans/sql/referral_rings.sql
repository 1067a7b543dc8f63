WITH RECURSIVE reaches (origin, target) AS (
    SELECT referrer_id, referee_id FROM links
    UNION
    SELECT origin, referee_id FROM reaches JOIN links ON referrer_id = target
),
ring_members AS (
    SELECT a.origin AS person_id, min(a.target) AS ring_id, count(*) AS ring_size
    FROM reaches a JOIN reaches b ON b.origin = a.target AND b.target = a.origin
    GROUP BY ALL
),
inner_links AS (
    SELECT a.ring_id, count(*) AS ring_links
    FROM links
    JOIN ring_members a ON a.person_id = referrer_id
    JOIN ring_members b ON b.person_id = referee_id AND b.ring_id = a.ring_id
    GROUP BY ALL
)
SELECT * FROM ring_members JOIN inner_links USING (ring_id)
