-- Versions of each recall with validity intervals (DuckDB).
WITH o AS (
    SELECT *, row_number() OVER w AS pos,
           lag(struct_pack(status, city, state, country, classification, product_type, event_id,
                           recalling_firm, address_1, postal_code, voluntary_mandated,
                           initial_firm_notification, distribution_pattern, recall_number,
                           product_description, product_quantity, reason_for_recall,
                           recall_initiation_date, center_classification_date, termination_date,
                           report_date, code_info)) OVER w AS prev,
           struct_pack(status, city, state, country, classification, product_type, event_id,
                       recalling_firm, address_1, postal_code, voluntary_mandated,
                       initial_firm_notification, distribution_pattern, recall_number,
                       product_description, product_quantity, reason_for_recall,
                       recall_initiation_date, center_classification_date, termination_date,
                       report_date, code_info) AS cur
    FROM recall_raw WHERE recall_number IS NOT NULL
    WINDOW w AS (PARTITION BY recall_number ORDER BY ingested_at,
                 status NULLS LAST, city NULLS LAST, state NULLS LAST, country NULLS LAST,
                 classification NULLS LAST, product_type NULLS LAST, event_id NULLS LAST,
                 recalling_firm NULLS LAST, address_1 NULLS LAST, postal_code NULLS LAST,
                 voluntary_mandated NULLS LAST, initial_firm_notification NULLS LAST,
                 distribution_pattern NULLS LAST, recall_number NULLS LAST,
                 product_description NULLS LAST, product_quantity NULLS LAST,
                 reason_for_recall NULLS LAST, recall_initiation_date NULLS LAST,
                 center_classification_date NULLS LAST, termination_date NULLS LAST,
                 report_date NULLS LAST, code_info NULLS LAST)
), v AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR prev IS DISTINCT FROM cur THEN 1 ELSE 0 END)
              OVER (PARTITION BY recall_number ORDER BY pos) AS version
    FROM o
), g AS (
    SELECT recall_number, version::INTEGER AS version, min(ingested_at) AS valid_from,
           first(status) AS status, first(classification) AS classification,
           first(termination_date) AS termination_date
    FROM v GROUP BY 1, 2
)
SELECT recall_number, version, status, classification, termination_date, valid_from,
       lead(valid_from) OVER (PARTITION BY recall_number ORDER BY version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY recall_number ORDER BY version) IS NULL AS is_current
FROM g
