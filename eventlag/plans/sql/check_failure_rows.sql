-- Staged rows behind each failed check (DuckDB).
SELECT 'stg_fda_recalls' AS model, 'recall_number' AS column_name, 'unique' AS check_name,
       recall_number AS row_key, recall_number AS value
FROM stg_recalls WHERE recall_number IN (
    SELECT recall_number FROM stg_recalls WHERE recall_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'stg_fda_recalls', 'recall_number', 'not_null', recall_number, NULL
FROM stg_recalls WHERE recall_number IS NULL
UNION ALL SELECT 'stg_fda_recalls', 'recall_initiation_date', 'not_null', recall_number, NULL
FROM stg_recalls WHERE recall_initiation_date IS NULL
UNION ALL SELECT 'stg_fda_recalls', 'classification', 'accepted_values', recall_number, classification
FROM stg_recalls WHERE classification NOT IN ('Class I', 'Class II', 'Class III')
UNION ALL SELECT 'stg_fda_recalls', 'recalling_firm', 'not_null', recall_number, NULL
FROM stg_recalls WHERE recalling_firm IS NULL
UNION ALL SELECT 'stg_cdc_outbreaks', 'outbreak_date', 'not_null', outbreak_id::VARCHAR, NULL
FROM stg_outbreaks WHERE outbreak_date IS NULL
UNION ALL SELECT 'stg_cdc_outbreaks', 'pathogen_raw', 'not_null', outbreak_id::VARCHAR, NULL
FROM stg_outbreaks WHERE pathogen_raw IS NULL
