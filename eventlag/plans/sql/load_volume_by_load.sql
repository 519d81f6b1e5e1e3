-- Rows, exact repeats and new keys per load of both raw tables (DuckDB).
WITH r AS (
    SELECT ingested_at, count(*) AS row_count, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM recall_raw x WHERE x.ingested_at = recall_raw.ingested_at)) AS exact_repeats
    FROM recall_raw GROUP BY 1
), firsts AS (
    SELECT min(ingested_at) AS ingested_at FROM recall_raw WHERE recall_number IS NOT NULL GROUP BY recall_number
), o AS (
    SELECT ingested_at, count(*) AS row_count FROM outbreak_raw GROUP BY 1
), od AS (
    SELECT ingested_at, count(*) AS d FROM (SELECT DISTINCT * FROM outbreak_raw) GROUP BY 1
), rd AS (
    SELECT ingested_at, count(*) AS d FROM (SELECT DISTINCT * FROM recall_raw) GROUP BY 1
)
SELECT 'recall_raw' AS source, r.ingested_at, r.row_count::BIGINT AS row_count,
       (r.row_count - rd.d)::BIGINT AS exact_repeats,
       (SELECT count(*) FROM firsts f WHERE f.ingested_at = r.ingested_at)::BIGINT AS new_keys
FROM r JOIN rd USING (ingested_at)
UNION ALL
SELECT 'outbreak_raw', o.ingested_at, o.row_count::BIGINT, (o.row_count - od.d)::BIGINT, NULL::BIGINT
FROM o JOIN od USING (ingested_at)
