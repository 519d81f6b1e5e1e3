-- Recalls whose reasons hold keywords of two or more pathogen categories (DuckDB).
WITH hits AS (
    SELECT r.recall_number, p.pathogen_category, p.fda_keyword
    FROM stg_recalls r JOIN pathogen_keywords p ON contains(lower(r.reason_for_recall), lower(p.fda_keyword))
    WHERE r.recall_number IS NOT NULL
)
SELECT recall_number, list_sort(list_distinct(list(pathogen_category))) AS categories,
       count(DISTINCT fda_keyword)::INTEGER AS keywords
FROM hits GROUP BY 1 HAVING count(DISTINCT pathogen_category) >= 2
