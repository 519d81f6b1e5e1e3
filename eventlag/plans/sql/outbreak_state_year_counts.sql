-- Outbreaks, illnesses and deaths per state and year (DuckDB).
SELECT state, outbreak_year, count(*)::BIGINT AS outbreaks,
       sum(illnesses)::BIGINT AS total_illnesses, sum(deaths)::BIGINT AS total_deaths
FROM stg_outbreaks GROUP BY 1, 2
