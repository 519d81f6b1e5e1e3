-- Classification changes between successive versions of each recall (DuckDB).
SELECT recall_number, from_classification, to_classification, changed_at FROM (
    SELECT recall_number, lag(classification) OVER w AS from_classification, classification AS to_classification,
           valid_from AS changed_at, lag(version) OVER w AS prev_version
    FROM recall_change_history WINDOW w AS (PARTITION BY recall_number ORDER BY version)
) WHERE prev_version IS NOT NULL AND from_classification IS DISTINCT FROM to_classification
