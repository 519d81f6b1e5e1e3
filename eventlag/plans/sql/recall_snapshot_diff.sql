-- New, absent, changed and unchanged recalls between the fetch and the current table (DuckDB).
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY recall_number ORDER BY ingested_at DESC, status NULLS LAST, city NULLS LAST, state NULLS LAST, country NULLS LAST, classification NULLS LAST, product_type NULLS LAST, event_id NULLS LAST, recalling_firm NULLS LAST, address_1 NULLS LAST, postal_code NULLS LAST, voluntary_mandated NULLS LAST, initial_firm_notification NULLS LAST, distribution_pattern NULLS LAST, recall_number NULLS LAST, product_description NULLS LAST, product_quantity NULLS LAST, reason_for_recall NULLS LAST, recall_initiation_date NULLS LAST, center_classification_date NULLS LAST, termination_date NULLS LAST, report_date NULLS LAST, code_info NULLS LAST) AS rn FROM recall_raw WHERE recall_number IS NOT NULL) x WHERE rn = 1), fet AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY recall_number ORDER BY fetch_id DESC, query_skip DESC, record_index DESC) AS rn FROM recall_page_ingest WHERE recall_number IS NOT NULL) x WHERE rn = 1)
SELECT coalesce(c.recall_number, f.recall_number) AS recall_number,
       CASE WHEN c.recall_number IS NULL THEN 'new' WHEN f.recall_number IS NULL THEN 'absent'
            WHEN c.status IS NOT DISTINCT FROM f.status AND c.city IS NOT DISTINCT FROM f.city AND c.state IS NOT DISTINCT FROM f.state AND c.country IS NOT DISTINCT FROM f.country AND c.classification IS NOT DISTINCT FROM f.classification AND c.product_type IS NOT DISTINCT FROM f.product_type AND c.event_id IS NOT DISTINCT FROM f.event_id AND c.recalling_firm IS NOT DISTINCT FROM f.recalling_firm AND c.address_1 IS NOT DISTINCT FROM f.address_1 AND c.postal_code IS NOT DISTINCT FROM f.postal_code AND c.voluntary_mandated IS NOT DISTINCT FROM f.voluntary_mandated AND c.initial_firm_notification IS NOT DISTINCT FROM f.initial_firm_notification AND c.distribution_pattern IS NOT DISTINCT FROM f.distribution_pattern AND c.recall_number IS NOT DISTINCT FROM f.recall_number AND c.product_description IS NOT DISTINCT FROM f.product_description AND c.product_quantity IS NOT DISTINCT FROM f.product_quantity AND c.reason_for_recall IS NOT DISTINCT FROM f.reason_for_recall AND c.recall_initiation_date IS NOT DISTINCT FROM f.recall_initiation_date AND c.center_classification_date IS NOT DISTINCT FROM f.center_classification_date AND c.termination_date IS NOT DISTINCT FROM f.termination_date AND c.report_date IS NOT DISTINCT FROM f.report_date AND c.code_info IS NOT DISTINCT FROM f.code_info THEN 'unchanged' ELSE 'changed' END AS change_type,
       CASE WHEN c.recall_number IS NOT NULL AND f.recall_number IS NOT NULL
            THEN list_filter([CASE WHEN c.status IS DISTINCT FROM f.status THEN 'status' END, CASE WHEN c.city IS DISTINCT FROM f.city THEN 'city' END, CASE WHEN c.state IS DISTINCT FROM f.state THEN 'state' END, CASE WHEN c.country IS DISTINCT FROM f.country THEN 'country' END, CASE WHEN c.classification IS DISTINCT FROM f.classification THEN 'classification' END, CASE WHEN c.product_type IS DISTINCT FROM f.product_type THEN 'product_type' END, CASE WHEN c.event_id IS DISTINCT FROM f.event_id THEN 'event_id' END, CASE WHEN c.recalling_firm IS DISTINCT FROM f.recalling_firm THEN 'recalling_firm' END, CASE WHEN c.address_1 IS DISTINCT FROM f.address_1 THEN 'address_1' END, CASE WHEN c.postal_code IS DISTINCT FROM f.postal_code THEN 'postal_code' END, CASE WHEN c.voluntary_mandated IS DISTINCT FROM f.voluntary_mandated THEN 'voluntary_mandated' END, CASE WHEN c.initial_firm_notification IS DISTINCT FROM f.initial_firm_notification THEN 'initial_firm_notification' END, CASE WHEN c.distribution_pattern IS DISTINCT FROM f.distribution_pattern THEN 'distribution_pattern' END, CASE WHEN c.recall_number IS DISTINCT FROM f.recall_number THEN 'recall_number' END, CASE WHEN c.product_description IS DISTINCT FROM f.product_description THEN 'product_description' END, CASE WHEN c.product_quantity IS DISTINCT FROM f.product_quantity THEN 'product_quantity' END, CASE WHEN c.reason_for_recall IS DISTINCT FROM f.reason_for_recall THEN 'reason_for_recall' END, CASE WHEN c.recall_initiation_date IS DISTINCT FROM f.recall_initiation_date THEN 'recall_initiation_date' END, CASE WHEN c.center_classification_date IS DISTINCT FROM f.center_classification_date THEN 'center_classification_date' END, CASE WHEN c.termination_date IS DISTINCT FROM f.termination_date THEN 'termination_date' END, CASE WHEN c.report_date IS DISTINCT FROM f.report_date THEN 'report_date' END, CASE WHEN c.code_info IS DISTINCT FROM f.code_info THEN 'code_info' END], lambda x: x IS NOT NULL) ELSE []::VARCHAR[] END AS changed_fields
FROM cur c FULL OUTER JOIN fet f ON c.recall_number = f.recall_number
