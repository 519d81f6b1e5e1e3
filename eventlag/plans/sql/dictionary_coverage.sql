-- Outbreaks and recalls tagged per distinct dictionary row (DuckDB).
SELECT p.pathogen_keyword, p.fda_keyword, p.pathogen_category,
       (SELECT count(DISTINCT o.outbreak_id) FROM stg_outbreaks o
         WHERE contains(lower(o.pathogen_raw), lower(p.pathogen_keyword)))::BIGINT AS outbreaks_tagged,
       (SELECT count(DISTINCT r.recall_number) FROM stg_recalls r
         WHERE contains(lower(r.reason_for_recall), lower(p.fda_keyword)))::BIGINT AS recalls_tagged
FROM (SELECT DISTINCT pathogen_keyword, fda_keyword, pathogen_category FROM pathogen_keywords) p
