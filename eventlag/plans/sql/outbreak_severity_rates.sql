-- Hospitalisation and death rates per tagged category (DuckDB).
WITH cats AS (
    SELECT DISTINCT o.outbreak_id, p.pathogen_category
    FROM stg_outbreaks o JOIN pathogen_keywords p ON contains(lower(o.pathogen_raw), lower(p.pathogen_keyword))
), rows AS (
    SELECT coalesce(c.pathogen_category, 'Untagged') AS pathogen_category, o.illnesses, o.hospitalizations, o.deaths
    FROM stg_outbreaks o LEFT JOIN cats c USING (outbreak_id)
)
SELECT pathogen_category, count(*)::BIGINT AS outbreaks, sum(illnesses)::BIGINT AS total_illnesses,
       CASE WHEN sum(CASE WHEN hospitalizations IS NOT NULL THEN illnesses END) > 0
            THEN sum(CASE WHEN illnesses IS NOT NULL THEN hospitalizations END)::DOUBLE
                 / sum(CASE WHEN hospitalizations IS NOT NULL THEN illnesses END) END AS hospitalization_rate,
       CASE WHEN sum(CASE WHEN deaths IS NOT NULL THEN illnesses END) > 0
            THEN sum(CASE WHEN illnesses IS NOT NULL THEN deaths END)::DOUBLE
                 / sum(CASE WHEN deaths IS NOT NULL THEN illnesses END) END AS death_rate
FROM rows GROUP BY 1
