-- Requests, errors, retries, records and cap flag per recorded fetch (DuckDB).
WITH per_skip AS (
    SELECT fetch_id, query_skip, count(*) AS req, count(*) FILTER (WHERE http_status = 200) AS ok
    FROM recall_pages GROUP BY 1, 2
), taken AS (
    SELECT fetch_id, count(*) AS records, max(query_skip) AS last_skip FROM recall_page_ingest GROUP BY 1
), f AS (
    SELECT fetch_id, count(*)::BIGINT AS requests,
           count(*) FILTER (WHERE http_status = 200)::BIGINT AS ok_replies,
           count(*) FILTER (WHERE http_status <> 200)::BIGINT AS error_replies,
           max(CASE WHEN http_status = 200 THEN json_extract(body, '$.meta.results.total')::BIGINT END) AS reported_total
    FROM recall_pages GROUP BY 1
)
SELECT f.fetch_id, f.requests, f.ok_replies, f.error_replies,
       (SELECT count(*) FROM per_skip s WHERE s.fetch_id = f.fetch_id AND s.req > 1)::BIGINT AS retried_skips,
       (SELECT count(*) FROM per_skip s WHERE s.fetch_id = f.fetch_id AND s.ok > 1)::BIGINT AS repeated_pages,
       coalesce(t.records, 0)::BIGINT AS records_taken, t.last_skip::BIGINT AS last_skip_taken,
       f.reported_total, coalesce(t.last_skip = 25900, false) AS cap_reached,
       (f.reported_total - coalesce(t.records, 0))::BIGINT AS short_by
FROM f LEFT JOIN taken t USING (fetch_id)
