-- Recalls, events, Class I recalls and date span per firm key (DuckDB).
WITH spelled AS (
    SELECT recalling_firm, count(*) AS rows,
           trim(regexp_replace(regexp_replace(lower(nfc_normalize(recalling_firm)), '[.,]', '', 'g'), '\s+', ' ', 'g')) AS firm_key
    FROM recall_raw WHERE recalling_firm IS NOT NULL GROUP BY 1
), names AS (
    SELECT recalling_firm, firm_key,
           first(recalling_firm ORDER BY rows DESC, recalling_firm) OVER (PARTITION BY firm_key) AS display_name
    FROM spelled WHERE firm_key <> ''
), s AS (
    SELECT recall_number, recalling_firm, event_id, coalesce(classification = 'Class I', false) AS hi,
           CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}')
                THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END AS d
    FROM recall_raw
    WHERE product_type = 'Food' AND recall_initiation_date IS NOT NULL AND recall_initiation_date <> ''
      AND recalling_firm IS NOT NULL
)
SELECT n.firm_key, min(n.display_name) AS display_name, count(DISTINCT s.recall_number)::BIGINT AS recalls,
       count(DISTINCT s.event_id)::BIGINT AS events,
       count(DISTINCT CASE WHEN s.hi THEN s.recall_number END)::BIGINT AS class_i_recalls,
       min(s.d) AS first_initiation_date, max(s.d) AS last_initiation_date
FROM s JOIN names n USING (recalling_firm)
GROUP BY 1
