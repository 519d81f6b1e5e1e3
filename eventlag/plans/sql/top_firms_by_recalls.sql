-- The 20 firms with the most food recalls (DuckDB).
SELECT row_number() OVER (ORDER BY recalls DESC, firm_key)::INTEGER AS rank, firm_key, display_name, recalls
FROM firm_recall_summary
ORDER BY recalls DESC, firm_key
LIMIT 20
