-- Outbreak x dictionary rows whose pathogen keyword the etiology holds (DuckDB).
SELECT o.outbreak_id, p.pathogen_keyword, p.fda_keyword, p.pathogen_category
FROM stg_outbreaks o JOIN pathogen_keywords p
  ON contains(lower(o.pathogen_raw), lower(p.pathogen_keyword))
