-- Food recalls per initiation month and classification (DuckDB).
SELECT recall_year, recall_month, classification,
       count(DISTINCT recall_number)::BIGINT AS recalls, count(*)::BIGINT AS rows
FROM stg_recalls WHERE recall_initiation_date IS NOT NULL
GROUP BY 1, 2, 3
