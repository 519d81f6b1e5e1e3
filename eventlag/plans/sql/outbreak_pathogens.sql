-- One row per listed pathogen of each staged outbreak (DuckDB).
WITH parts AS (
    SELECT outbreak_id, generate_subscripts(string_split(pathogen_raw, ';'), 1) AS i,
           unnest(string_split(pathogen_raw, ';')) AS part
    FROM stg_outbreaks
), kept AS (
    SELECT outbreak_id, i, regexp_replace(part, '^\s+|\s+$', '', 'g') AS pathogen FROM parts
)
SELECT outbreak_id, row_number() OVER (PARTITION BY outbreak_id ORDER BY i)::INTEGER AS position, pathogen
FROM kept WHERE pathogen <> ''
