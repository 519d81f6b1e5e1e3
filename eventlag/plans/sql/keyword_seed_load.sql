-- The dictionary as a table (DuckDB).
SELECT pathogen_keyword, fda_keyword, pathogen_category FROM pathogen_keywords
