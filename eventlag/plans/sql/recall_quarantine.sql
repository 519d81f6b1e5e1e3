-- Raw recall rows set aside, one row per failed rule (DuckDB).
WITH r AS (SELECT * FROM recall_raw)
SELECT r.*, 'missing_recall_number' AS reason FROM r WHERE recall_number IS NULL OR recall_number = ''
UNION ALL SELECT r.*, 'bad_initiation_date' FROM r
 WHERE product_type = 'Food' AND recall_initiation_date IS NOT NULL AND recall_initiation_date <> ''
   AND (NOT regexp_full_match(recall_initiation_date, '[0-9]{8}') OR try_strptime(recall_initiation_date, '%Y%m%d') IS NULL)
UNION ALL SELECT r.*, 'bad_report_date' FROM r
 WHERE report_date IS NOT NULL AND report_date <> ''
   AND (NOT regexp_full_match(report_date, '[0-9]{8}') OR try_strptime(report_date, '%Y%m%d') IS NULL)
UNION ALL SELECT r.*, 'bad_classification_date' FROM r
 WHERE center_classification_date IS NOT NULL AND center_classification_date <> ''
   AND (NOT regexp_full_match(center_classification_date, '[0-9]{8}') OR try_strptime(center_classification_date, '%Y%m%d') IS NULL)
UNION ALL SELECT r.*, 'unknown_classification' FROM r
 WHERE classification IS NOT NULL AND classification NOT IN ('Class I', 'Class II', 'Class III', 'Not Yet Classified')
