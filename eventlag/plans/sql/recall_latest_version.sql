-- Current version of each recall number (DuckDB).
SELECT status, city, state, country, classification, product_type, event_id, recalling_firm,
       address_1, postal_code, voluntary_mandated, initial_firm_notification, distribution_pattern,
       recall_number, product_description, product_quantity, reason_for_recall,
       recall_initiation_date, center_classification_date, termination_date, report_date,
       code_info, ingested_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY recall_number
        ORDER BY ingested_at DESC,
                 status NULLS LAST, city NULLS LAST, state NULLS LAST, country NULLS LAST,
                 classification NULLS LAST, product_type NULLS LAST, event_id NULLS LAST,
                 recalling_firm NULLS LAST, address_1 NULLS LAST, postal_code NULLS LAST,
                 voluntary_mandated NULLS LAST, initial_firm_notification NULLS LAST,
                 distribution_pattern NULLS LAST, recall_number NULLS LAST,
                 product_description NULLS LAST, product_quantity NULLS LAST,
                 reason_for_recall NULLS LAST, recall_initiation_date NULLS LAST,
                 center_classification_date NULLS LAST, termination_date NULLS LAST,
                 report_date NULLS LAST, code_info NULLS LAST) AS rn
    FROM recall_raw WHERE recall_number IS NOT NULL
) ranked WHERE rn = 1
