-- The current recall table after merging the fetch by recall number (DuckDB).
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY recall_number ORDER BY ingested_at DESC, status NULLS LAST, city NULLS LAST, state NULLS LAST, country NULLS LAST, classification NULLS LAST, product_type NULLS LAST, event_id NULLS LAST, recalling_firm NULLS LAST, address_1 NULLS LAST, postal_code NULLS LAST, voluntary_mandated NULLS LAST, initial_firm_notification NULLS LAST, distribution_pattern NULLS LAST, recall_number NULLS LAST, product_description NULLS LAST, product_quantity NULLS LAST, reason_for_recall NULLS LAST, recall_initiation_date NULLS LAST, center_classification_date NULLS LAST, termination_date NULLS LAST, report_date NULLS LAST, code_info NULLS LAST) AS rn FROM recall_raw WHERE recall_number IS NOT NULL) x WHERE rn = 1), fet AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY recall_number ORDER BY fetch_id DESC, query_skip DESC, record_index DESC) AS rn FROM recall_page_ingest WHERE recall_number IS NOT NULL) x WHERE rn = 1)
SELECT CASE WHEN (c.recall_number IS NULL OR (f.recall_number IS NOT NULL AND NOT (c.status IS NOT DISTINCT FROM f.status AND c.city IS NOT DISTINCT FROM f.city AND c.state IS NOT DISTINCT FROM f.state AND c.country IS NOT DISTINCT FROM f.country AND c.classification IS NOT DISTINCT FROM f.classification AND c.product_type IS NOT DISTINCT FROM f.product_type AND c.event_id IS NOT DISTINCT FROM f.event_id AND c.recalling_firm IS NOT DISTINCT FROM f.recalling_firm AND c.address_1 IS NOT DISTINCT FROM f.address_1 AND c.postal_code IS NOT DISTINCT FROM f.postal_code AND c.voluntary_mandated IS NOT DISTINCT FROM f.voluntary_mandated AND c.initial_firm_notification IS NOT DISTINCT FROM f.initial_firm_notification AND c.distribution_pattern IS NOT DISTINCT FROM f.distribution_pattern AND c.recall_number IS NOT DISTINCT FROM f.recall_number AND c.product_description IS NOT DISTINCT FROM f.product_description AND c.product_quantity IS NOT DISTINCT FROM f.product_quantity AND c.reason_for_recall IS NOT DISTINCT FROM f.reason_for_recall AND c.recall_initiation_date IS NOT DISTINCT FROM f.recall_initiation_date AND c.center_classification_date IS NOT DISTINCT FROM f.center_classification_date AND c.termination_date IS NOT DISTINCT FROM f.termination_date AND c.report_date IS NOT DISTINCT FROM f.report_date AND c.code_info IS NOT DISTINCT FROM f.code_info))) THEN f.status ELSE c.status END AS status, CASE WHEN (c.recall_number IS NULL OR (f.recall_number IS NOT NULL AND NOT (c.status IS NOT DISTINCT FROM f.status AND c.city IS NOT DISTINCT FROM f.city AND c.state IS NOT DISTINCT FROM f.state AND c.country IS NOT DISTINCT FROM f.country AND c.classification IS NOT DISTINCT FROM f.classification AND c.product_type IS NOT DISTINCT FROM f.product_type AND c.event_id IS NOT DISTINCT FROM f.event_id AND c.recalling_firm IS NOT DISTINCT FROM f.recalling_firm AND c.address_1 IS NOT DISTINCT FROM f.address_1 AND c.postal_code IS NOT DISTINCT FROM f.postal_code AND c.voluntary_mandated IS NOT DISTINCT FROM f.voluntary_mandated AND c.initial_firm_notification IS NOT DISTINCT FROM f.initial_firm_notification AND c.distribution_pattern IS NOT DISTINCT FROM f.distribution_pattern AND c.recall_number IS NOT DISTINCT FROM f.recall_number AND c.product_description IS NOT DISTINCT FROM f.product_description AND c.product_quantity IS NOT DISTINCT FROM f.product_quantity AND c.reason_for_recall IS NOT DISTINCT FROM f.reason_for_recall AND c.recall_initiation_date IS NOT DISTINCT FROM f.recall_initiation_date AND c.center_classification_date IS NOT DISTINCT FROM f.center_classification_date AND c.termination_date IS NOT DISTINCT FROM f.termination_date AND c.report_date IS NOT DISTINCT FROM f.report_date AND c.code_info IS NOT DISTINCT FROM f.code_info))) THEN f.city ELSE c.city END AS city, CASE WHEN (c.recall_number IS NULL OR (f.recall_number IS NOT NULL AND NOT (c.status IS NOT DISTINCT FROM f.status AND c.city IS NOT DISTINCT FROM f.city AND c.state IS NOT DISTINCT FROM f.state AND c.country IS NOT DISTINCT FROM f.country AND c.classification IS NOT DISTINCT FROM f.classification AND c.product_type IS NOT DISTINCT FROM f.product_type AND c.event_id IS NOT DISTINCT FROM f.event_id AND c.recalling_firm IS NOT DISTINCT FROM f.recalling_firm AND c.address_1 IS NOT DISTINCT FROM f.address_1 AND c.postal_code IS NOT DISTINCT FROM f.postal_code AND c.voluntary_mandated IS NOT DISTINCT FROM f.voluntary_mandated AND c.initial_firm_notification IS NOT DISTINCT FROM f.initial_firm_notification AND c.distribution_pattern IS NOT DISTINCT FROM f.distribution_pattern AND c.recall_number IS NOT DISTINCT FROM f.recall_number AND c.product_description IS NOT DISTINCT FROM f.product_description AND c.product_quantity IS NOT DISTINCT FROM f.product_quantity AND c.reason_for_recall IS NOT DISTINCT FROM f.reason_for_recall AND c.recall_initiation_date IS NOT DISTINCT FROM f.recall_initiation_date AND c.center_classification_date IS NOT DISTINCT FROM f.center_classification_date AND c.termination_date IS NOT DISTINCT FROM f.termination_date AND c.report_date IS NOT DISTINCT FROM f.report_date AND c.code_info IS NOT DISTINCT FROM f.code_info))) THEN f.state ELSE c.state END AS state, CASE WHEN (c.recall_number IS NULL OR (f.recall_number IS NOT NULL AND NOT (c.status IS NOT DISTINCT FROM f.status AND c.city IS NOT DISTINCT FROM f.city AND c.state IS NOT DISTINCT FROM f.state AND c.country IS NOT DISTINCT FROM f.country AND c.classification IS NOT DISTINCT FROM f.classification AND c.product_type IS NOT DISTINCT FROM f.product_type AND c.event_id IS NOT DISTINCT FROM f.event_id AND c.recalling_firm IS NOT DISTINCT FROM f.recalling_firm AND c.address_1 IS NOT DISTINCT FROM f.address_1 AND c.postal_code IS NOT DISTINCT FROM f.postal_code AND c.voluntary_mandated IS NOT DISTINCT FROM f.voluntary_mandated AND c.initial_firm_notification IS NOT DISTINCT FROM f.initial_firm_notification AND c.distribution_pattern IS NOT DISTINCT FROM f.distribution_pattern AND c.recall_number IS NOT DISTINCT FROM f.recall_number AND c.product_description IS NOT DISTINCT FROM f.product_description AND c.product_quantity IS NOT DISTINCT FROM f.product_quantity AND c.reason_for_recall IS NOT DISTINCT FROM f.reason_for_recall AND c.recall_initiation_date IS NOT DISTINCT FROM f.recall_initiation_date AND c.center_classification_date IS NOT DISTINCT FROM f.center_classification_date AND c.termination_date IS NOT DISTINCT FROM f.termination_date AND c.report_date IS NOT DISTINCT FROM f.report_date AND c.code_info IS NOT DISTINCT FROM f.code_info))) THEN f.country ELSE c.country END AS country, CASE WHEN (c.recall_number IS NULL OR (f.recall_number IS NOT NULL AND NOT (c.status IS NOT DISTINCT FROM f.status AND c.city IS NOT DISTINCT FROM f.city AND c.state IS NOT DISTINCT FROM f.state AND c.country IS NOT DISTINCT FROM f.country AND c.classification IS NOT DISTINCT FROM f.classification AND c.product_type IS NOT DISTINCT FROM f.product_type AND c.event_id IS NOT DISTINCT FROM f.event_id AND c.recalling_firm IS NOT DISTINCT FROM f.recalling_firm AND c.address_1 IS NOT DISTINCT FROM f.address_1 AND c.postal_code IS NOT DISTINCT FROM f.postal_code AND c.voluntary_mandated IS NOT DISTINCT FROM f.voluntary_mandated AND c.initial_firm_notification IS NOT DISTINCT FROM f.initial_firm_notification AND c.distribution_pattern IS NOT DISTINCT FROM f.distribution_pattern AND c.recall_number IS NOT DISTINCT FROM f.recall_number AND c.product_description IS NOT DISTINCT FROM f.product_description AND c.product_quantity IS NOT DISTINCT FROM f.product_quantity AND c.reason_for_recall IS NOT DISTINCT FROM f.reason_for_recall AND c.recall_initiation_date IS NOT DISTINCT FROM f.recall_initiation_date AND c.center_classification_date IS NOT DISTINCT FROM f.center_classification_date AND c.termination_date IS NOT DISTINCT FROM f.termination_date AND c.report_date IS NOT DISTINCT FROM f.report_date AND c.code_info IS NOT DISTINCT FROM f.code_info))) THEN f.classification ELSE c.classification END AS classification, CASE WHEN (c.recall_number IS NULL OR (f.recall_number IS NOT NULL AND NOT (c.status IS NOT DISTINCT FROM f.status AND c.city IS NOT DISTINCT FROM f.city AND c.state IS NOT DISTINCT FROM f.state AND c.country IS NOT DISTINCT FROM f.country AND c.classification IS NOT DISTINCT FROM f.classification AND c.product_type IS NOT DISTINCT FROM f.product_type AND c.event_id IS NOT DISTINCT FROM f.event_id AND c.recalling_firm IS NOT DISTINCT FROM f.recalling_firm AND c.address_1 IS NOT DISTINCT FROM f.address_1 AND c.postal_code IS NOT DISTINCT FROM f.postal_code AND c.voluntary_mandated IS NOT DISTINCT FROM f.voluntary_mandated AND c.initial_firm_notification IS NOT DISTINCT FROM f.initial_firm_notification AND c.distribution_pattern IS NOT DISTINCT FROM f.distribution_pattern AND c.recall_number IS NOT DISTINCT FROM f.recall_number AND c.product_description IS NOT DISTINCT FROM f.product_description AND c.product_quantity IS NOT DISTINCT FROM f.product_quantity AND c.reason_for_recall IS NOT DISTINCT FROM f.reason_for_recall AND c.recall_initiation_date IS NOT DISTINCT FROM f.recall_initiation_date AND c.center_classification_date IS NOT DISTINCT FROM f.center_classification_date AND c.termination_date IS NOT DISTINCT FROM f.termination_date AND c.report_date IS NOT DISTINCT FROM f.report_date AND c.code_info IS NOT DISTINCT FROM f.code_info))) THEN f.product_type ELSE c.product_type END AS product_type, CASE WHEN (c.recall_number IS NULL OR (f.recall_number IS NOT NULL AND NOT (c.status IS NOT DISTINCT FROM f.status AND c.city IS NOT DISTINCT FROM f.city AND c.state IS NOT DISTINCT FROM f.state AND c.country IS NOT DISTINCT FROM f.country AND c.classification IS NOT DISTINCT FROM f.classification AND c.product_type IS NOT DISTINCT FROM f.product_type AND c.event_id IS NOT DISTINCT FROM f.event_id AND c.recalling_firm IS NOT DISTINCT FROM f.recalling_firm AND c.address_1 IS NOT DISTINCT FROM f.address_1 AND c.postal_code IS NOT DISTINCT FROM f.postal_code AND c.voluntary_mandated IS NOT DISTINCT FROM f.voluntary_mandated AND c.initial_firm_notification IS NOT DISTINCT FROM f.initial_firm_notification AND c.distribution_pattern IS NOT DISTINCT FROM f.distribution_pattern AND c.recall_number IS NOT DISTINCT FROM f.recall_number AND c.product_description IS NOT DISTINCT FROM f.product_description AND c.product_quantity IS NOT DISTINCT FROM f.product_quantity AND c.reason_for_recall IS NOT DISTINCT FROM f.reason_for_recall AND c.recall_initiation_date IS NOT DISTINCT FROM f.recall_initiation_date AND c.center_classification_date IS NOT DISTINCT FROM f.center_classification_date AND c.termination_date IS NOT DISTINCT FROM f.termination_date AND c.report_date IS NOT DISTINCT FROM f.report_date AND c.code_info IS NOT DISTINCT FROM f.code_info))) THEN f.event_id ELSE c.event_id END AS event_id, CASE WHEN (c.recall_number IS NULL OR (f.recall_number IS NOT NULL AND NOT (c.status IS NOT DISTINCT FROM f.status AND c.city IS NOT DISTINCT FROM f.city AND c.state IS NOT DISTINCT FROM f.state AND c.country IS NOT DISTINCT FROM f.country AND c.classification IS NOT DISTINCT FROM f.classification AND c.product_type IS NOT DISTINCT FROM f.product_type AND c.event_id IS NOT DISTINCT FROM f.event_id AND c.recalling_firm IS NOT DISTINCT FROM f.recalling_firm AND c.address_1 IS NOT DISTINCT FROM f.address_1 AND c.postal_code IS NOT DISTINCT FROM f.postal_code AND c.voluntary_mandated IS NOT DISTINCT FROM f.voluntary_mandated AND c.initial_firm_notification IS NOT DISTINCT FROM f.initial_firm_notification AND c.distribution_pattern IS NOT DISTINCT FROM f.distribution_pattern AND c.recall_number IS NOT DISTINCT FROM f.recall_number AND c.product_description IS NOT DISTINCT FROM f.product_description AND c.product_quantity IS NOT DISTINCT FROM f.product_quantity AND c.reason_for_recall IS NOT DISTINCT FROM f.reason_for_recall AND c.recall_initiation_date IS NOT DISTINCT FROM f.recall_initiation_date AND c.center_classification_date IS NOT DISTINCT FROM f.center_classification_date AND c.termination_date IS NOT DISTINCT FROM f.termination_date AND c.report_date IS NOT DISTINCT FROM f.report_date AND c.code_info IS NOT DISTINCT FROM f.code_info))) THEN f.recalling_firm ELSE c.recalling_firm END AS recalling_firm, CASE WHEN (c.recall_number IS NULL OR (f.recall_number IS NOT NULL AND NOT (c.status IS NOT DISTINCT FROM f.status AND c.city IS NOT DISTINCT FROM f.city AND c.state IS NOT DISTINCT FROM f.state AND c.country IS NOT DISTINCT FROM f.country AND c.classification IS NOT DISTINCT FROM f.classification AND c.product_type IS NOT DISTINCT FROM f.product_type AND c.event_id IS NOT DISTINCT FROM f.event_id AND c.recalling_firm IS NOT DISTINCT FROM f.recalling_firm AND c.address_1 IS NOT DISTINCT FROM f.address_1 AND c.postal_code IS NOT DISTINCT FROM f.postal_code AND c.voluntary_mandated IS NOT DISTINCT FROM f.voluntary_mandated AND c.initial_firm_notification IS NOT DISTINCT FROM f.initial_firm_notification AND c.distribution_pattern IS NOT DISTINCT FROM f.distribution_pattern AND c.recall_number IS NOT DISTINCT FROM f.recall_number AND c.product_description IS NOT DISTINCT FROM f.product_description AND c.product_quantity IS NOT DISTINCT FROM f.product_quantity AND c.reason_for_recall IS NOT DISTINCT FROM f.reason_for_recall AND c.recall_initiation_date IS NOT DISTINCT FROM f.recall_initiation_date AND c.center_classification_date IS NOT DISTINCT FROM f.center_classification_date AND c.termination_date IS NOT DISTINCT FROM f.termination_date AND c.report_date IS NOT DISTINCT FROM f.report_date AND c.code_info IS NOT DISTINCT FROM f.code_info))) THEN f.address_1 ELSE c.address_1 END AS address_1, CASE WHEN (c.recall_number IS NULL OR (f.recall_number IS NOT NULL AND NOT (c.status IS NOT DISTINCT FROM f.status AND c.city IS NOT DISTINCT FROM f.city AND c.state IS NOT DISTINCT FROM f.state AND c.country IS NOT DISTINCT FROM f.country AND c.classification IS NOT DISTINCT FROM f.classification AND c.product_type IS NOT DISTINCT FROM f.product_type AND c.event_id IS NOT DISTINCT FROM f.event_id AND c.recalling_firm IS NOT DISTINCT FROM f.recalling_firm AND c.address_1 IS NOT DISTINCT FROM f.address_1 AND c.postal_code IS NOT DISTINCT FROM f.postal_code AND c.voluntary_mandated IS NOT DISTINCT FROM f.voluntary_mandated AND c.initial_firm_notification IS NOT DISTINCT FROM f.initial_firm_notification AND c.distribution_pattern IS NOT DISTINCT FROM f.distribution_pattern AND c.recall_number IS NOT DISTINCT FROM f.recall_number AND c.product_description IS NOT DISTINCT FROM f.product_description AND c.product_quantity IS NOT DISTINCT FROM f.product_quantity AND c.reason_for_recall IS NOT DISTINCT FROM f.reason_for_recall AND c.recall_initiation_date IS NOT DISTINCT FROM f.recall_initiation_date AND c.center_classification_date IS NOT DISTINCT FROM f.center_classification_date AND c.termination_date IS NOT DISTINCT FROM f.termination_date AND c.report_date IS NOT DISTINCT FROM f.report_date AND c.code_info IS NOT DISTINCT FROM f.code_info))) THEN f.postal_code ELSE c.postal_code END AS postal_code, CASE WHEN (c.recall_number IS NULL OR (f.recall_number IS NOT NULL AND NOT (c.status IS NOT DISTINCT FROM f.status AND c.city IS NOT DISTINCT FROM f.city AND c.state IS NOT DISTINCT FROM f.state AND c.country IS NOT DISTINCT FROM f.country AND c.classification IS NOT DISTINCT FROM f.classification AND c.product_type IS NOT DISTINCT FROM f.product_type AND c.event_id IS NOT DISTINCT FROM f.event_id AND c.recalling_firm IS NOT DISTINCT FROM f.recalling_firm AND c.address_1 IS NOT DISTINCT FROM f.address_1 AND c.postal_code IS NOT DISTINCT FROM f.postal_code AND c.voluntary_mandated IS NOT DISTINCT FROM f.voluntary_mandated AND c.initial_firm_notification IS NOT DISTINCT FROM f.initial_firm_notification AND c.distribution_pattern IS NOT DISTINCT FROM f.distribution_pattern AND c.recall_number IS NOT DISTINCT FROM f.recall_number AND c.product_description IS NOT DISTINCT FROM f.product_description AND c.product_quantity IS NOT DISTINCT FROM f.product_quantity AND c.reason_for_recall IS NOT DISTINCT FROM f.reason_for_recall AND c.recall_initiation_date IS NOT DISTINCT FROM f.recall_initiation_date AND c.center_classification_date IS NOT DISTINCT FROM f.center_classification_date AND c.termination_date IS NOT DISTINCT FROM f.termination_date AND c.report_date IS NOT DISTINCT FROM f.report_date AND c.code_info IS NOT DISTINCT FROM f.code_info))) THEN f.voluntary_mandated ELSE c.voluntary_mandated END AS voluntary_mandated, CASE WHEN (c.recall_number IS NULL OR (f.recall_number IS NOT NULL AND NOT (c.status IS NOT DISTINCT FROM f.status AND c.city IS NOT DISTINCT FROM f.city AND c.state IS NOT DISTINCT FROM f.state AND c.country IS NOT DISTINCT FROM f.country AND c.classification IS NOT DISTINCT FROM f.classification AND c.product_type IS NOT DISTINCT FROM f.product_type AND c.event_id IS NOT DISTINCT FROM f.event_id AND c.recalling_firm IS NOT DISTINCT FROM f.recalling_firm AND c.address_1 IS NOT DISTINCT FROM f.address_1 AND c.postal_code IS NOT DISTINCT FROM f.postal_code AND c.voluntary_mandated IS NOT DISTINCT FROM f.voluntary_mandated AND c.initial_firm_notification IS NOT DISTINCT FROM f.initial_firm_notification AND c.distribution_pattern IS NOT DISTINCT FROM f.distribution_pattern AND c.recall_number IS NOT DISTINCT FROM f.recall_number AND c.product_description IS NOT DISTINCT FROM f.product_description AND c.product_quantity IS NOT DISTINCT FROM f.product_quantity AND c.reason_for_recall IS NOT DISTINCT FROM f.reason_for_recall AND c.recall_initiation_date IS NOT DISTINCT FROM f.recall_initiation_date AND c.center_classification_date IS NOT DISTINCT FROM f.center_classification_date AND c.termination_date IS NOT DISTINCT FROM f.termination_date AND c.report_date IS NOT DISTINCT FROM f.report_date AND c.code_info IS NOT DISTINCT FROM f.code_info))) THEN f.initial_firm_notification ELSE c.initial_firm_notification END AS initial_firm_notification, CASE WHEN (c.recall_number IS NULL OR (f.recall_number IS NOT NULL AND NOT (c.status IS NOT DISTINCT FROM f.status AND c.city IS NOT DISTINCT FROM f.city AND c.state IS NOT DISTINCT FROM f.state AND c.country IS NOT DISTINCT FROM f.country AND c.classification IS NOT DISTINCT FROM f.classification AND c.product_type IS NOT DISTINCT FROM f.product_type AND c.event_id IS NOT DISTINCT FROM f.event_id AND c.recalling_firm IS NOT DISTINCT FROM f.recalling_firm AND c.address_1 IS NOT DISTINCT FROM f.address_1 AND c.postal_code IS NOT DISTINCT FROM f.postal_code AND c.voluntary_mandated IS NOT DISTINCT FROM f.voluntary_mandated AND c.initial_firm_notification IS NOT DISTINCT FROM f.initial_firm_notification AND c.distribution_pattern IS NOT DISTINCT FROM f.distribution_pattern AND c.recall_number IS NOT DISTINCT FROM f.recall_number AND c.product_description IS NOT DISTINCT FROM f.product_description AND c.product_quantity IS NOT DISTINCT FROM f.product_quantity AND c.reason_for_recall IS NOT DISTINCT FROM f.reason_for_recall AND c.recall_initiation_date IS NOT DISTINCT FROM f.recall_initiation_date AND c.center_classification_date IS NOT DISTINCT FROM f.center_classification_date AND c.termination_date IS NOT DISTINCT FROM f.termination_date AND c.report_date IS NOT DISTINCT FROM f.report_date AND c.code_info IS NOT DISTINCT FROM f.code_info))) THEN f.distribution_pattern ELSE c.distribution_pattern END AS distribution_pattern, CASE WHEN (c.recall_number IS NULL OR (f.recall_number IS NOT NULL AND NOT (c.status IS NOT DISTINCT FROM f.status AND c.city IS NOT DISTINCT FROM f.city AND c.state IS NOT DISTINCT FROM f.state AND c.country IS NOT DISTINCT FROM f.country AND c.classification IS NOT DISTINCT FROM f.classification AND c.product_type IS NOT DISTINCT FROM f.product_type AND c.event_id IS NOT DISTINCT FROM f.event_id AND c.recalling_firm IS NOT DISTINCT FROM f.recalling_firm AND c.address_1 IS NOT DISTINCT FROM f.address_1 AND c.postal_code IS NOT DISTINCT FROM f.postal_code AND c.voluntary_mandated IS NOT DISTINCT FROM f.voluntary_mandated AND c.initial_firm_notification IS NOT DISTINCT FROM f.initial_firm_notification AND c.distribution_pattern IS NOT DISTINCT FROM f.distribution_pattern AND c.recall_number IS NOT DISTINCT FROM f.recall_number AND c.product_description IS NOT DISTINCT FROM f.product_description AND c.product_quantity IS NOT DISTINCT FROM f.product_quantity AND c.reason_for_recall IS NOT DISTINCT FROM f.reason_for_recall AND c.recall_initiation_date IS NOT DISTINCT FROM f.recall_initiation_date AND c.center_classification_date IS NOT DISTINCT FROM f.center_classification_date AND c.termination_date IS NOT DISTINCT FROM f.termination_date AND c.report_date IS NOT DISTINCT FROM f.report_date AND c.code_info IS NOT DISTINCT FROM f.code_info))) THEN f.recall_number ELSE c.recall_number END AS recall_number, CASE WHEN (c.recall_number IS NULL OR (f.recall_number IS NOT NULL AND NOT (c.status IS NOT DISTINCT FROM f.status AND c.city IS NOT DISTINCT FROM f.city AND c.state IS NOT DISTINCT FROM f.state AND c.country IS NOT DISTINCT FROM f.country AND c.classification IS NOT DISTINCT FROM f.classification AND c.product_type IS NOT DISTINCT FROM f.product_type AND c.event_id IS NOT DISTINCT FROM f.event_id AND c.recalling_firm IS NOT DISTINCT FROM f.recalling_firm AND c.address_1 IS NOT DISTINCT FROM f.address_1 AND c.postal_code IS NOT DISTINCT FROM f.postal_code AND c.voluntary_mandated IS NOT DISTINCT FROM f.voluntary_mandated AND c.initial_firm_notification IS NOT DISTINCT FROM f.initial_firm_notification AND c.distribution_pattern IS NOT DISTINCT FROM f.distribution_pattern AND c.recall_number IS NOT DISTINCT FROM f.recall_number AND c.product_description IS NOT DISTINCT FROM f.product_description AND c.product_quantity IS NOT DISTINCT FROM f.product_quantity AND c.reason_for_recall IS NOT DISTINCT FROM f.reason_for_recall AND c.recall_initiation_date IS NOT DISTINCT FROM f.recall_initiation_date AND c.center_classification_date IS NOT DISTINCT FROM f.center_classification_date AND c.termination_date IS NOT DISTINCT FROM f.termination_date AND c.report_date IS NOT DISTINCT FROM f.report_date AND c.code_info IS NOT DISTINCT FROM f.code_info))) THEN f.product_description ELSE c.product_description END AS product_description, CASE WHEN (c.recall_number IS NULL OR (f.recall_number IS NOT NULL AND NOT (c.status IS NOT DISTINCT FROM f.status AND c.city IS NOT DISTINCT FROM f.city AND c.state IS NOT DISTINCT FROM f.state AND c.country IS NOT DISTINCT FROM f.country AND c.classification IS NOT DISTINCT FROM f.classification AND c.product_type IS NOT DISTINCT FROM f.product_type AND c.event_id IS NOT DISTINCT FROM f.event_id AND c.recalling_firm IS NOT DISTINCT FROM f.recalling_firm AND c.address_1 IS NOT DISTINCT FROM f.address_1 AND c.postal_code IS NOT DISTINCT FROM f.postal_code AND c.voluntary_mandated IS NOT DISTINCT FROM f.voluntary_mandated AND c.initial_firm_notification IS NOT DISTINCT FROM f.initial_firm_notification AND c.distribution_pattern IS NOT DISTINCT FROM f.distribution_pattern AND c.recall_number IS NOT DISTINCT FROM f.recall_number AND c.product_description IS NOT DISTINCT FROM f.product_description AND c.product_quantity IS NOT DISTINCT FROM f.product_quantity AND c.reason_for_recall IS NOT DISTINCT FROM f.reason_for_recall AND c.recall_initiation_date IS NOT DISTINCT FROM f.recall_initiation_date AND c.center_classification_date IS NOT DISTINCT FROM f.center_classification_date AND c.termination_date IS NOT DISTINCT FROM f.termination_date AND c.report_date IS NOT DISTINCT FROM f.report_date AND c.code_info IS NOT DISTINCT FROM f.code_info))) THEN f.product_quantity ELSE c.product_quantity END AS product_quantity, CASE WHEN (c.recall_number IS NULL OR (f.recall_number IS NOT NULL AND NOT (c.status IS NOT DISTINCT FROM f.status AND c.city IS NOT DISTINCT FROM f.city AND c.state IS NOT DISTINCT FROM f.state AND c.country IS NOT DISTINCT FROM f.country AND c.classification IS NOT DISTINCT FROM f.classification AND c.product_type IS NOT DISTINCT FROM f.product_type AND c.event_id IS NOT DISTINCT FROM f.event_id AND c.recalling_firm IS NOT DISTINCT FROM f.recalling_firm AND c.address_1 IS NOT DISTINCT FROM f.address_1 AND c.postal_code IS NOT DISTINCT FROM f.postal_code AND c.voluntary_mandated IS NOT DISTINCT FROM f.voluntary_mandated AND c.initial_firm_notification IS NOT DISTINCT FROM f.initial_firm_notification AND c.distribution_pattern IS NOT DISTINCT FROM f.distribution_pattern AND c.recall_number IS NOT DISTINCT FROM f.recall_number AND c.product_description IS NOT DISTINCT FROM f.product_description AND c.product_quantity IS NOT DISTINCT FROM f.product_quantity AND c.reason_for_recall IS NOT DISTINCT FROM f.reason_for_recall AND c.recall_initiation_date IS NOT DISTINCT FROM f.recall_initiation_date AND c.center_classification_date IS NOT DISTINCT FROM f.center_classification_date AND c.termination_date IS NOT DISTINCT FROM f.termination_date AND c.report_date IS NOT DISTINCT FROM f.report_date AND c.code_info IS NOT DISTINCT FROM f.code_info))) THEN f.reason_for_recall ELSE c.reason_for_recall END AS reason_for_recall, CASE WHEN (c.recall_number IS NULL OR (f.recall_number IS NOT NULL AND NOT (c.status IS NOT DISTINCT FROM f.status AND c.city IS NOT DISTINCT FROM f.city AND c.state IS NOT DISTINCT FROM f.state AND c.country IS NOT DISTINCT FROM f.country AND c.classification IS NOT DISTINCT FROM f.classification AND c.product_type IS NOT DISTINCT FROM f.product_type AND c.event_id IS NOT DISTINCT FROM f.event_id AND c.recalling_firm IS NOT DISTINCT FROM f.recalling_firm AND c.address_1 IS NOT DISTINCT FROM f.address_1 AND c.postal_code IS NOT DISTINCT FROM f.postal_code AND c.voluntary_mandated IS NOT DISTINCT FROM f.voluntary_mandated AND c.initial_firm_notification IS NOT DISTINCT FROM f.initial_firm_notification AND c.distribution_pattern IS NOT DISTINCT FROM f.distribution_pattern AND c.recall_number IS NOT DISTINCT FROM f.recall_number AND c.product_description IS NOT DISTINCT FROM f.product_description AND c.product_quantity IS NOT DISTINCT FROM f.product_quantity AND c.reason_for_recall IS NOT DISTINCT FROM f.reason_for_recall AND c.recall_initiation_date IS NOT DISTINCT FROM f.recall_initiation_date AND c.center_classification_date IS NOT DISTINCT FROM f.center_classification_date AND c.termination_date IS NOT DISTINCT FROM f.termination_date AND c.report_date IS NOT DISTINCT FROM f.report_date AND c.code_info IS NOT DISTINCT FROM f.code_info))) THEN f.recall_initiation_date ELSE c.recall_initiation_date END AS recall_initiation_date, CASE WHEN (c.recall_number IS NULL OR (f.recall_number IS NOT NULL AND NOT (c.status IS NOT DISTINCT FROM f.status AND c.city IS NOT DISTINCT FROM f.city AND c.state IS NOT DISTINCT FROM f.state AND c.country IS NOT DISTINCT FROM f.country AND c.classification IS NOT DISTINCT FROM f.classification AND c.product_type IS NOT DISTINCT FROM f.product_type AND c.event_id IS NOT DISTINCT FROM f.event_id AND c.recalling_firm IS NOT DISTINCT FROM f.recalling_firm AND c.address_1 IS NOT DISTINCT FROM f.address_1 AND c.postal_code IS NOT DISTINCT FROM f.postal_code AND c.voluntary_mandated IS NOT DISTINCT FROM f.voluntary_mandated AND c.initial_firm_notification IS NOT DISTINCT FROM f.initial_firm_notification AND c.distribution_pattern IS NOT DISTINCT FROM f.distribution_pattern AND c.recall_number IS NOT DISTINCT FROM f.recall_number AND c.product_description IS NOT DISTINCT FROM f.product_description AND c.product_quantity IS NOT DISTINCT FROM f.product_quantity AND c.reason_for_recall IS NOT DISTINCT FROM f.reason_for_recall AND c.recall_initiation_date IS NOT DISTINCT FROM f.recall_initiation_date AND c.center_classification_date IS NOT DISTINCT FROM f.center_classification_date AND c.termination_date IS NOT DISTINCT FROM f.termination_date AND c.report_date IS NOT DISTINCT FROM f.report_date AND c.code_info IS NOT DISTINCT FROM f.code_info))) THEN f.center_classification_date ELSE c.center_classification_date END AS center_classification_date, CASE WHEN (c.recall_number IS NULL OR (f.recall_number IS NOT NULL AND NOT (c.status IS NOT DISTINCT FROM f.status AND c.city IS NOT DISTINCT FROM f.city AND c.state IS NOT DISTINCT FROM f.state AND c.country IS NOT DISTINCT FROM f.country AND c.classification IS NOT DISTINCT FROM f.classification AND c.product_type IS NOT DISTINCT FROM f.product_type AND c.event_id IS NOT DISTINCT FROM f.event_id AND c.recalling_firm IS NOT DISTINCT FROM f.recalling_firm AND c.address_1 IS NOT DISTINCT FROM f.address_1 AND c.postal_code IS NOT DISTINCT FROM f.postal_code AND c.voluntary_mandated IS NOT DISTINCT FROM f.voluntary_mandated AND c.initial_firm_notification IS NOT DISTINCT FROM f.initial_firm_notification AND c.distribution_pattern IS NOT DISTINCT FROM f.distribution_pattern AND c.recall_number IS NOT DISTINCT FROM f.recall_number AND c.product_description IS NOT DISTINCT FROM f.product_description AND c.product_quantity IS NOT DISTINCT FROM f.product_quantity AND c.reason_for_recall IS NOT DISTINCT FROM f.reason_for_recall AND c.recall_initiation_date IS NOT DISTINCT FROM f.recall_initiation_date AND c.center_classification_date IS NOT DISTINCT FROM f.center_classification_date AND c.termination_date IS NOT DISTINCT FROM f.termination_date AND c.report_date IS NOT DISTINCT FROM f.report_date AND c.code_info IS NOT DISTINCT FROM f.code_info))) THEN f.termination_date ELSE c.termination_date END AS termination_date, CASE WHEN (c.recall_number IS NULL OR (f.recall_number IS NOT NULL AND NOT (c.status IS NOT DISTINCT FROM f.status AND c.city IS NOT DISTINCT FROM f.city AND c.state IS NOT DISTINCT FROM f.state AND c.country IS NOT DISTINCT FROM f.country AND c.classification IS NOT DISTINCT FROM f.classification AND c.product_type IS NOT DISTINCT FROM f.product_type AND c.event_id IS NOT DISTINCT FROM f.event_id AND c.recalling_firm IS NOT DISTINCT FROM f.recalling_firm AND c.address_1 IS NOT DISTINCT FROM f.address_1 AND c.postal_code IS NOT DISTINCT FROM f.postal_code AND c.voluntary_mandated IS NOT DISTINCT FROM f.voluntary_mandated AND c.initial_firm_notification IS NOT DISTINCT FROM f.initial_firm_notification AND c.distribution_pattern IS NOT DISTINCT FROM f.distribution_pattern AND c.recall_number IS NOT DISTINCT FROM f.recall_number AND c.product_description IS NOT DISTINCT FROM f.product_description AND c.product_quantity IS NOT DISTINCT FROM f.product_quantity AND c.reason_for_recall IS NOT DISTINCT FROM f.reason_for_recall AND c.recall_initiation_date IS NOT DISTINCT FROM f.recall_initiation_date AND c.center_classification_date IS NOT DISTINCT FROM f.center_classification_date AND c.termination_date IS NOT DISTINCT FROM f.termination_date AND c.report_date IS NOT DISTINCT FROM f.report_date AND c.code_info IS NOT DISTINCT FROM f.code_info))) THEN f.report_date ELSE c.report_date END AS report_date, CASE WHEN (c.recall_number IS NULL OR (f.recall_number IS NOT NULL AND NOT (c.status IS NOT DISTINCT FROM f.status AND c.city IS NOT DISTINCT FROM f.city AND c.state IS NOT DISTINCT FROM f.state AND c.country IS NOT DISTINCT FROM f.country AND c.classification IS NOT DISTINCT FROM f.classification AND c.product_type IS NOT DISTINCT FROM f.product_type AND c.event_id IS NOT DISTINCT FROM f.event_id AND c.recalling_firm IS NOT DISTINCT FROM f.recalling_firm AND c.address_1 IS NOT DISTINCT FROM f.address_1 AND c.postal_code IS NOT DISTINCT FROM f.postal_code AND c.voluntary_mandated IS NOT DISTINCT FROM f.voluntary_mandated AND c.initial_firm_notification IS NOT DISTINCT FROM f.initial_firm_notification AND c.distribution_pattern IS NOT DISTINCT FROM f.distribution_pattern AND c.recall_number IS NOT DISTINCT FROM f.recall_number AND c.product_description IS NOT DISTINCT FROM f.product_description AND c.product_quantity IS NOT DISTINCT FROM f.product_quantity AND c.reason_for_recall IS NOT DISTINCT FROM f.reason_for_recall AND c.recall_initiation_date IS NOT DISTINCT FROM f.recall_initiation_date AND c.center_classification_date IS NOT DISTINCT FROM f.center_classification_date AND c.termination_date IS NOT DISTINCT FROM f.termination_date AND c.report_date IS NOT DISTINCT FROM f.report_date AND c.code_info IS NOT DISTINCT FROM f.code_info))) THEN f.code_info ELSE c.code_info END AS code_info,
       CASE WHEN (c.recall_number IS NULL OR (f.recall_number IS NOT NULL AND NOT (c.status IS NOT DISTINCT FROM f.status AND c.city IS NOT DISTINCT FROM f.city AND c.state IS NOT DISTINCT FROM f.state AND c.country IS NOT DISTINCT FROM f.country AND c.classification IS NOT DISTINCT FROM f.classification AND c.product_type IS NOT DISTINCT FROM f.product_type AND c.event_id IS NOT DISTINCT FROM f.event_id AND c.recalling_firm IS NOT DISTINCT FROM f.recalling_firm AND c.address_1 IS NOT DISTINCT FROM f.address_1 AND c.postal_code IS NOT DISTINCT FROM f.postal_code AND c.voluntary_mandated IS NOT DISTINCT FROM f.voluntary_mandated AND c.initial_firm_notification IS NOT DISTINCT FROM f.initial_firm_notification AND c.distribution_pattern IS NOT DISTINCT FROM f.distribution_pattern AND c.recall_number IS NOT DISTINCT FROM f.recall_number AND c.product_description IS NOT DISTINCT FROM f.product_description AND c.product_quantity IS NOT DISTINCT FROM f.product_quantity AND c.reason_for_recall IS NOT DISTINCT FROM f.reason_for_recall AND c.recall_initiation_date IS NOT DISTINCT FROM f.recall_initiation_date AND c.center_classification_date IS NOT DISTINCT FROM f.center_classification_date AND c.termination_date IS NOT DISTINCT FROM f.termination_date AND c.report_date IS NOT DISTINCT FROM f.report_date AND c.code_info IS NOT DISTINCT FROM f.code_info))) THEN TIMESTAMPTZ '2026-08-03 12:00:00+00' ELSE c.ingested_at END AS ingested_at
FROM cur c FULL OUTER JOIN fet f ON c.recall_number = f.recall_number
