WITH names AS (
    SELECT referrer_id, regexp_replace(lower(referee_name), ' +', ' ', 'g') AS name, count(*) AS referrals
    FROM current_referrals
    WHERE referee_name IS NOT NULL
    GROUP BY ALL
),
-- DuckDB's levenshtein counts bytes, of which one code point has up to four.
close AS MATERIALIZED (
    SELECT referrer_id, a.name AS name_a, b.name AS name_b, a.referrals AS referrals_a, b.referrals AS referrals_b
    FROM names a JOIN names b USING (referrer_id)
    WHERE a.name < b.name AND abs(length(a.name) - length(b.name)) <= 1 AND levenshtein(a.name, b.name) <= 4
)
SELECT * FROM close
WHERE list_bool_or(list_transform(range(length(name_a) + 1), lambda kept:
    left(name_a, kept) = left(name_b, kept) AND (
        substr(name_a, kept + 2) = substr(name_b, kept + 2)
        OR substr(name_a, kept + 1) = substr(name_b, kept + 2)
        OR substr(name_a, kept + 2) = substr(name_b, kept + 1))))
