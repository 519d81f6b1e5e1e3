-- Size, firms, date span and severity per recall event (DuckDB).
WITH s AS (
    SELECT event_id, recall_number, recalling_firm,
           CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}')
                THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END AS d,
           coalesce(classification = 'Class I', false) AS hi
    FROM recall_raw
    WHERE product_type = 'Food' AND recall_initiation_date IS NOT NULL AND recall_initiation_date <> ''
      AND event_id IS NOT NULL
)
SELECT event_id, count(DISTINCT recall_number)::BIGINT AS recalls, count(DISTINCT recalling_firm)::BIGINT AS firms,
       min(d) AS first_initiation_date, max(d) AS last_initiation_date, bool_or(hi) AS any_high_severity
FROM s GROUP BY 1
