-- Firm spellings with a shared key and the most used spelling per key (DuckDB).
WITH spelled AS (
    SELECT recalling_firm, count(*)::BIGINT AS rows,
           trim(regexp_replace(regexp_replace(lower(nfc_normalize(recalling_firm)), '[.,]', '', 'g'), '\s+', ' ', 'g')) AS firm_key
    FROM recall_raw WHERE recalling_firm IS NOT NULL GROUP BY 1
), named AS (
    SELECT *, first(recalling_firm ORDER BY rows DESC, recalling_firm) OVER (PARTITION BY firm_key) AS display_name
    FROM spelled WHERE firm_key <> ''
)
SELECT recalling_firm, firm_key, rows, display_name FROM named
