-- Incremental staging ends with exactly the staged recalls (DuckDB).
SELECT
    recall_number, status, classification, product_type, product_description,
    reason_for_recall, recalling_firm, city, state, country, distribution_pattern,
    voluntary_mandated,
    CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}')
         THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END AS recall_initiation_date,
    CASE WHEN regexp_full_match(report_date, '[0-9]{8}')
         THEN try_strptime(report_date, '%Y%m%d')::DATE END AS report_date,
    CASE WHEN regexp_full_match(center_classification_date, '[0-9]{8}')
         THEN try_strptime(center_classification_date, '%Y%m%d')::DATE END AS center_classification_date,
    year(CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}')
         THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END)::INTEGER AS recall_year,
    month(CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}')
         THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END)::INTEGER AS recall_month,
    coalesce(classification = 'Class I', false) AS is_high_severity,
    ingested_at
FROM recall_raw
WHERE product_type = 'Food'
  AND recall_initiation_date IS NOT NULL
  AND recall_initiation_date <> ''
