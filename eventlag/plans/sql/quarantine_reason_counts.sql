-- Rows set aside per raw table and reason (DuckDB).
SELECT 'recall_raw' AS table_name, reason, count(*)::BIGINT AS rows FROM recall_quarantine GROUP BY 2
UNION ALL
SELECT 'outbreak_raw', reason, count(*)::BIGINT FROM outbreak_quarantine GROUP BY 2
