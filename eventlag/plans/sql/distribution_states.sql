-- Food recalls per state code named in the distribution pattern, plus nationwide (DuckDB).
WITH parts AS (
    SELECT recall_number, unnest(regexp_split_to_array(distribution_pattern, '[^A-Za-z]+')) AS part
    FROM stg_recalls WHERE distribution_pattern IS NOT NULL
), named AS (
    SELECT recall_number, part AS state_code FROM parts
    WHERE part IN ('AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA','KS',
                   'KY','LA','ME','MD','MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY',
                   'NC','ND','OH','OK','OR','PA','RI','SC','SD','TN','TX','UT','VT','VA','WA','WV',
                   'WI','WY')
    UNION ALL
    SELECT recall_number, 'NATIONWIDE' FROM stg_recalls WHERE contains(lower(distribution_pattern), 'nationwide')
)
SELECT state_code, count(DISTINCT recall_number)::BIGINT AS recalls FROM named GROUP BY 1
