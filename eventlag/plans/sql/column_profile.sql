-- Nulls, blanks, distinct values and longest text per raw column (DuckDB).
WITH r AS (UNPIVOT (SELECT * EXCLUDE (ingested_at) FROM recall_raw) ON COLUMNS(*) INTO NAME column_name VALUE v),
     o AS (UNPIVOT (SELECT * EXCLUDE (ingested_at) FROM outbreak_raw) ON COLUMNS(*) INTO NAME column_name VALUE v)
SELECT 'recall_raw' AS table_name, c.column_name, (SELECT count(*) FROM recall_raw)::BIGINT AS rows,
       ((SELECT count(*) FROM recall_raw) - coalesce(x.nn, 0))::BIGINT AS nulls,
       coalesce(x.blanks, 0)::BIGINT AS blanks, coalesce(x.d, 0)::BIGINT AS distinct_values, x.ml::INTEGER AS max_length
FROM (SELECT column_name FROM (DESCRIBE recall_raw) WHERE column_name <> 'ingested_at') c
LEFT JOIN (SELECT column_name, count(*) AS nn, count(*) FILTER (WHERE regexp_full_match(v, '\s*')) AS blanks,
                  count(DISTINCT v) AS d, max(length(v)) AS ml FROM r GROUP BY 1) x USING (column_name)
UNION ALL
SELECT 'outbreak_raw', c.column_name, (SELECT count(*) FROM outbreak_raw),
       ((SELECT count(*) FROM outbreak_raw) - coalesce(x.nn, 0)),
       coalesce(x.blanks, 0), coalesce(x.d, 0), x.ml::INTEGER
FROM (SELECT column_name FROM (DESCRIBE outbreak_raw) WHERE column_name <> 'ingested_at') c
LEFT JOIN (SELECT column_name, count(*) AS nn, count(*) FILTER (WHERE regexp_full_match(v, '\s*')) AS blanks,
                  count(DISTINCT v) AS d, max(length(v)) AS ml FROM o GROUP BY 1) x USING (column_name)
UNION ALL
SELECT 'recall_raw', 'ingested_at', count(*), count(*) - count(ingested_at), 0, count(DISTINCT ingested_at), NULL
FROM recall_raw
UNION ALL
SELECT 'outbreak_raw', 'ingested_at', count(*), count(*) - count(ingested_at), 0, count(DISTINCT ingested_at), NULL
FROM outbreak_raw
