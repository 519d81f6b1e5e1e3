-- Records the recorded fetches take: first 200 reply per offset, unbroken run from 0 (DuckDB).
WITH ok AS (
    SELECT fetch_id, query_skip, request_id, body FROM recall_pages
    WHERE http_status = 200 AND query_skip >= 0 AND query_skip < 26000 AND query_skip % 100 = 0
), firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY fetch_id, query_skip ORDER BY request_id) AS rn FROM ok
    ) WHERE rn = 1
), sized AS (
    SELECT fetch_id, query_skip, json_extract(body, '$.results[*]') AS recs FROM firsts
), valid AS (
    SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY query_skip) - 1 AS pos
    FROM sized WHERE coalesce(len(recs), 0) > 0
), taken AS (
    SELECT fetch_id, query_skip, recs FROM valid WHERE query_skip = pos * 100
), exploded AS (
    SELECT fetch_id, query_skip, i, recs[i + 1] AS rec
    FROM (SELECT fetch_id, query_skip, recs, unnest(range(len(recs))) AS i FROM taken)
)
SELECT fetch_id, query_skip, i::INTEGER AS record_index, json_extract_string(rec, '$.status') AS status, json_extract_string(rec, '$.city') AS city, json_extract_string(rec, '$.state') AS state, json_extract_string(rec, '$.country') AS country, json_extract_string(rec, '$.classification') AS classification, json_extract_string(rec, '$.product_type') AS product_type, json_extract_string(rec, '$.event_id') AS event_id, json_extract_string(rec, '$.recalling_firm') AS recalling_firm, json_extract_string(rec, '$.address_1') AS address_1, json_extract_string(rec, '$.postal_code') AS postal_code, json_extract_string(rec, '$.voluntary_mandated') AS voluntary_mandated, json_extract_string(rec, '$.initial_firm_notification') AS initial_firm_notification, json_extract_string(rec, '$.distribution_pattern') AS distribution_pattern, json_extract_string(rec, '$.recall_number') AS recall_number, json_extract_string(rec, '$.product_description') AS product_description, json_extract_string(rec, '$.product_quantity') AS product_quantity, json_extract_string(rec, '$.reason_for_recall') AS reason_for_recall, json_extract_string(rec, '$.recall_initiation_date') AS recall_initiation_date, json_extract_string(rec, '$.center_classification_date') AS center_classification_date, json_extract_string(rec, '$.termination_date') AS termination_date, json_extract_string(rec, '$.report_date') AS report_date, json_extract_string(rec, '$.code_info') AS code_info
FROM exploded
