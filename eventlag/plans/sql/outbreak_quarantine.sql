-- Raw food outbreak rows set aside, one row per failed rule (DuckDB).
WITH k AS (
    SELECT * FROM outbreak_raw
    WHERE primary_mode = 'Food' AND year IS NOT NULL AND etiology IS NOT NULL AND etiology <> ''
)
SELECT k.*, 'missing_month' AS reason FROM k WHERE month IS NULL
UNION ALL SELECT k.*, 'bad_month' FROM k
 WHERE month IS NOT NULL AND NOT coalesce(
     regexp_full_match(trim(month), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
     AND try_cast(trim(month) AS DECIMAL(38,10)) = floor(try_cast(trim(month) AS DECIMAL(38,10)))
     AND try_cast(trim(month) AS DECIMAL(38,10)) BETWEEN 1 AND 12, false)
UNION ALL SELECT k.*, 'bad_count_illnesses' FROM k
 WHERE illnesses IS NOT NULL AND NOT regexp_full_match(trim(illnesses), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
UNION ALL SELECT k.*, 'bad_count_hospitalizations' FROM k
 WHERE hospitalizations IS NOT NULL AND NOT regexp_full_match(trim(hospitalizations), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
UNION ALL SELECT k.*, 'bad_count_deaths' FROM k
 WHERE deaths IS NOT NULL AND NOT regexp_full_match(trim(deaths), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
