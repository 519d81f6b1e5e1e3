-- Keys carried by the records of every successful reply against the 22 fields (DuckDB).
WITH recs AS (
    SELECT unnest(json_extract(body, '$.results[*]')) AS rec FROM recall_pages WHERE http_status = 200
), keys AS (
    SELECT unnest(json_keys(rec)) AS field FROM recs
), expected AS (
    SELECT unnest(['status', 'city', 'state', 'country', 'classification', 'product_type', 'event_id',
                   'recalling_firm', 'address_1', 'postal_code', 'voluntary_mandated', 'initial_firm_notification',
                   'distribution_pattern', 'recall_number', 'product_description', 'product_quantity',
                   'reason_for_recall', 'recall_initiation_date', 'center_classification_date',
                   'termination_date', 'report_date', 'code_info']) AS field
), seen AS (SELECT field, count(*) AS n FROM keys GROUP BY 1)
SELECT coalesce(e.field, s.field) AS field, coalesce(s.n, 0)::BIGINT AS records_with_key,
       (SELECT count(*) FROM recs)::BIGINT AS records, e.field IS NOT NULL AS expected
FROM expected e FULL OUTER JOIN seen s ON e.field = s.field
