-- Outbreaks and illnesses per year and tagged category, Untagged otherwise (DuckDB).
WITH cats AS (
    SELECT DISTINCT o.outbreak_id, p.pathogen_category
    FROM stg_outbreaks o JOIN pathogen_keywords p
      ON contains(lower(o.pathogen_raw), lower(p.pathogen_keyword))
), all_cats AS (
    SELECT o.outbreak_year, coalesce(c.pathogen_category, 'Untagged') AS pathogen_category, o.illnesses
    FROM stg_outbreaks o LEFT JOIN cats c USING (outbreak_id)
)
SELECT outbreak_year, pathogen_category, count(*)::BIGINT AS outbreaks, sum(illnesses)::BIGINT AS total_illnesses
FROM all_cats GROUP BY 1, 2
