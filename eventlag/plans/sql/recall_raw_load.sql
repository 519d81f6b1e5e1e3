-- The raw recall table loaded from the records of the 2026-08-03 fetches (DuckDB).
SELECT status, city, state, country, classification, product_type, event_id, recalling_firm, address_1, postal_code, voluntary_mandated, initial_firm_notification, distribution_pattern, recall_number, product_description, product_quantity, reason_for_recall, recall_initiation_date, center_classification_date, termination_date, report_date, code_info, TIMESTAMPTZ '2026-08-03 12:00:00+00' AS ingested_at
FROM recall_page_ingest
WHERE fetch_id IN (SELECT fetch_id FROM recall_pages GROUP BY 1
                   HAVING (min(fetched_at) AT TIME ZONE 'UTC')::DATE = DATE '2026-08-03')
