-- The nine checks on the staged tables (DuckDB).
SELECT model, column_name, check_name, failures::BIGINT AS failures, failures = 0 AS passed FROM (
SELECT 'stg_fda_recalls' AS model, 'recall_number' AS column_name, 'unique' AS check_name,
       (SELECT count(*) FROM (SELECT recall_number FROM stg_recalls WHERE recall_number IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1))::BIGINT AS failures
UNION ALL SELECT 'stg_fda_recalls', 'recall_number', 'not_null',
       (SELECT count(*) FROM stg_recalls WHERE recall_number IS NULL)
UNION ALL SELECT 'stg_fda_recalls', 'recall_initiation_date', 'not_null',
       (SELECT count(*) FROM stg_recalls WHERE recall_initiation_date IS NULL)
UNION ALL SELECT 'stg_fda_recalls', 'classification', 'accepted_values',
       (SELECT count(DISTINCT classification) FROM stg_recalls
         WHERE classification NOT IN ('Class I', 'Class II', 'Class III'))
UNION ALL SELECT 'stg_fda_recalls', 'recalling_firm', 'not_null',
       (SELECT count(*) FROM stg_recalls WHERE recalling_firm IS NULL)
UNION ALL SELECT 'stg_cdc_outbreaks', 'outbreak_id', 'unique',
       (SELECT count(*) FROM (SELECT outbreak_id FROM stg_outbreaks WHERE outbreak_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'stg_cdc_outbreaks', 'outbreak_id', 'not_null',
       (SELECT count(*) FROM stg_outbreaks WHERE outbreak_id IS NULL)
UNION ALL SELECT 'stg_cdc_outbreaks', 'outbreak_date', 'not_null',
       (SELECT count(*) FROM stg_outbreaks WHERE outbreak_date IS NULL)
UNION ALL SELECT 'stg_cdc_outbreaks', 'pathogen_raw', 'not_null',
       (SELECT count(*) FROM stg_outbreaks WHERE pathogen_raw IS NULL)
) checks
