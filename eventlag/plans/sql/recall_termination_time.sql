-- Days terminated food recalls stayed open per classification (DuckDB).
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY recall_number ORDER BY ingested_at DESC,
            status NULLS LAST, city NULLS LAST, state NULLS LAST, country NULLS LAST,
            classification NULLS LAST, product_type NULLS LAST, event_id NULLS LAST,
            recalling_firm NULLS LAST, address_1 NULLS LAST, postal_code NULLS LAST,
            voluntary_mandated NULLS LAST, initial_firm_notification NULLS LAST,
            distribution_pattern NULLS LAST, recall_number NULLS LAST,
            product_description NULLS LAST, product_quantity NULLS LAST,
            reason_for_recall NULLS LAST, recall_initiation_date NULLS LAST,
            center_classification_date NULLS LAST, termination_date NULLS LAST,
            report_date NULLS LAST, code_info NULLS LAST) AS rn
        FROM recall_raw WHERE recall_number IS NOT NULL) x WHERE rn = 1
), d AS (
    SELECT classification,
           (try_strptime(termination_date, '%Y%m%d')::DATE - try_strptime(recall_initiation_date, '%Y%m%d')::DATE) AS days
    FROM cur
    WHERE product_type = 'Food' AND status = 'Terminated'
      AND regexp_full_match(recall_initiation_date, '[0-9]{8}') AND try_strptime(recall_initiation_date, '%Y%m%d') IS NOT NULL
      AND regexp_full_match(termination_date, '[0-9]{8}') AND try_strptime(termination_date, '%Y%m%d') IS NOT NULL
)
SELECT classification, count(*)::BIGINT AS recalls,
       sign(sum(days)) * ((20 * abs(sum(days))::HUGEINT + count(*)) // (2 * count(*))) / 10.0 + 0.0 AS avg_days_open,
       median(days)::DOUBLE AS median_days_open
FROM d GROUP BY 1
