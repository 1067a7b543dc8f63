WITH trimmed AS (SELECT *, as_text(value) AS cleaned FROM raw_cells)
SELECT table_name, column_name,
       count(*) AS row_count,
       count(*) FILTER (value IS NULL) AS raw_nulls,
       count(*) FILTER (trim(value, ' ') = '') AS blanks,
       count(*) FILTER (trim(value, ' ') = 'null') AS null_tokens,
       count(*) FILTER (cleaned <> value) AS padded,
       count(DISTINCT cleaned) AS distinct_values,
       max(length(cleaned))::INTEGER AS max_length
FROM trimmed
GROUP BY ALL
