-- Etiology texts no dictionary keyword covers (DuckDB).
SELECT pathogen_raw, count(*)::BIGINT AS outbreaks, sum(illnesses)::BIGINT AS total_illnesses
FROM stg_outbreaks o
WHERE NOT EXISTS (SELECT 1 FROM pathogen_keywords p WHERE contains(lower(o.pathogen_raw), lower(p.pathogen_keyword)))
GROUP BY 1
