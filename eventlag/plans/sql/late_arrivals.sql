-- Recalls first loaded more than 60 days after initiation, first load excluded (DuckDB).
WITH per AS (
    SELECT recall_number, min(ingested_at) AS first_ingested_at,
           min(CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}')
                    THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END) AS recall_initiation_date
    FROM recall_raw WHERE recall_number IS NOT NULL GROUP BY 1
)
SELECT recall_number, recall_initiation_date, first_ingested_at,
       ((first_ingested_at AT TIME ZONE 'UTC')::DATE - recall_initiation_date)::INTEGER AS days_late
FROM per
WHERE recall_initiation_date IS NOT NULL
  AND first_ingested_at <> (SELECT min(ingested_at) FROM recall_raw)
  AND ((first_ingested_at AT TIME ZONE 'UTC')::DATE - recall_initiation_date) > 60
