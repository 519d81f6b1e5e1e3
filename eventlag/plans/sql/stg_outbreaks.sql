-- Typed, numbered food outbreaks (DuckDB), from the raw outbreak table.
SELECT
    row_number() OVER (ORDER BY
        year ASC NULLS LAST, month ASC NULLS LAST, state ASC NULLS LAST, etiology ASC NULLS LAST,
        primary_mode ASC NULLS LAST, serotype_or_genotype ASC NULLS LAST,
        etiology_status ASC NULLS LAST, setting ASC NULLS LAST, illnesses ASC NULLS LAST,
        hospitalizations ASC NULLS LAST, deaths ASC NULLS LAST, food_vehicle ASC NULLS LAST,
        food_contaminated_ingredient ASC NULLS LAST, ifsac_category ASC NULLS LAST,
        water_exposure ASC NULLS LAST, water_type ASC NULLS LAST, animal_type ASC NULLS LAST
    )::BIGINT AS outbreak_id,
    try_cast(try_cast(trim(year) AS DECIMAL(38,0)) AS INTEGER) AS outbreak_year,
    try_cast(try_cast(trim(month) AS DECIMAL(38,0)) AS INTEGER) AS outbreak_month,
    state, primary_mode, etiology AS pathogen_raw, etiology_status, setting, food_vehicle,
    food_contaminated_ingredient, ifsac_category AS food_category,
    try_cast(try_cast(trim(illnesses) AS DECIMAL(38,0)) AS INTEGER) AS illnesses,
    try_cast(try_cast(trim(hospitalizations) AS DECIMAL(38,0)) AS INTEGER) AS hospitalizations,
    try_cast(try_cast(trim(deaths) AS DECIMAL(38,0)) AS INTEGER) AS deaths,
    CASE WHEN try_cast(try_cast(trim(month) AS DECIMAL(38,0)) AS INTEGER) BETWEEN 1 AND 12
          AND try_cast(try_cast(trim(year) AS DECIMAL(38,0)) AS INTEGER) BETWEEN 1 AND 9999
         THEN make_date(try_cast(try_cast(trim(year) AS DECIMAL(38,0)) AS INTEGER),
                        try_cast(try_cast(trim(month) AS DECIMAL(38,0)) AS INTEGER), 1) END AS outbreak_date
FROM outbreak_raw
WHERE primary_mode = 'Food' AND year IS NOT NULL AND etiology IS NOT NULL AND etiology <> ''
