-- Rows and distinct recall numbers per 7-day load window and classification (DuckDB).
SELECT TIMESTAMPTZ '2026-01-05 00:00:00+00' + INTERVAL 7 DAY * floor(epoch_us(ingested_at - TIMESTAMPTZ '2026-01-05 00:00:00+00') / 604800000000)::BIGINT AS window_start,
       classification, count(*)::BIGINT AS rows, count(DISTINCT recall_number)::BIGINT AS recall_numbers
FROM recall_raw GROUP BY 1, 2
