-- Distinct recall keywords found in each staged recall's reason (DuckDB).
SELECT DISTINCT r.recall_number, r.recall_initiation_date, k.fda_keyword
FROM stg_recalls r JOIN (SELECT DISTINCT fda_keyword FROM pathogen_keywords) k
  ON contains(lower(r.reason_for_recall), lower(k.fda_keyword))
