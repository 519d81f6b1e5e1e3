-- Days from initiation to centre classification per initiation year (DuckDB).
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY recall_number ORDER BY ingested_at DESC, status NULLS LAST, city NULLS LAST, state NULLS LAST, country NULLS LAST, classification NULLS LAST, product_type NULLS LAST, event_id NULLS LAST, recalling_firm NULLS LAST, address_1 NULLS LAST, postal_code NULLS LAST, voluntary_mandated NULLS LAST, initial_firm_notification NULLS LAST, distribution_pattern NULLS LAST, recall_number NULLS LAST, product_description NULLS LAST, product_quantity NULLS LAST, reason_for_recall NULLS LAST, recall_initiation_date NULLS LAST, center_classification_date NULLS LAST, termination_date NULLS LAST, report_date NULLS LAST, code_info NULLS LAST) AS rn FROM recall_raw WHERE recall_number IS NOT NULL) x WHERE rn = 1), d AS (
    SELECT year(CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END)::INTEGER AS recall_year,
           (CASE WHEN regexp_full_match(center_classification_date, '[0-9]{8}') THEN try_strptime(center_classification_date, '%Y%m%d')::DATE END - CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END) AS delay
    FROM cur WHERE product_type = 'Food' AND CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END IS NOT NULL
      AND CASE WHEN regexp_full_match(center_classification_date, '[0-9]{8}') THEN try_strptime(center_classification_date, '%Y%m%d')::DATE END IS NOT NULL
)
SELECT recall_year, count(*)::BIGINT AS recalls, median(delay)::DOUBLE AS median_delay_days,
       (count(*) FILTER (WHERE delay BETWEEN 0 AND 30))::DOUBLE / count(*) AS share_within_30
FROM d GROUP BY 1
