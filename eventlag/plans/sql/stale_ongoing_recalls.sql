-- Current recalls still ongoing more than 730 days after initiation (DuckDB).
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY recall_number ORDER BY ingested_at DESC, status NULLS LAST, city NULLS LAST, state NULLS LAST, country NULLS LAST, classification NULLS LAST, product_type NULLS LAST, event_id NULLS LAST, recalling_firm NULLS LAST, address_1 NULLS LAST, postal_code NULLS LAST, voluntary_mandated NULLS LAST, initial_firm_notification NULLS LAST, distribution_pattern NULLS LAST, recall_number NULLS LAST, product_description NULLS LAST, product_quantity NULLS LAST, reason_for_recall NULLS LAST, recall_initiation_date NULLS LAST, center_classification_date NULLS LAST, termination_date NULLS LAST, report_date NULLS LAST, code_info NULLS LAST) AS rn FROM recall_raw WHERE recall_number IS NOT NULL) x WHERE rn = 1),
     as_of AS (SELECT (max(ingested_at) AT TIME ZONE 'UTC')::DATE AS d FROM recall_raw)
SELECT recall_number, recalling_firm, CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END AS recall_initiation_date,
       ((SELECT d FROM as_of) - CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END)::INTEGER AS days_open
FROM cur
WHERE status = 'Ongoing' AND CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END IS NOT NULL
  AND ((SELECT d FROM as_of) - CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END) > 730
