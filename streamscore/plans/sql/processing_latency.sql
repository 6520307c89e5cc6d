-- Per status: distinct raw events, backlog without a processing time, receipt-to-processing seconds.
WITH raw AS (SELECT DISTINCT ON (raw_event_id) * FROM raw_event_log),
lat AS (SELECT processing_status, processed_at,
          (epoch_us(processed_at) - epoch_us(received_at)) AS us FROM raw)
SELECT processing_status, count(*)::BIGINT AS total_events,
  count(*) FILTER (WHERE processed_at IS NULL)::BIGINT AS unprocessed_events,
  round(avg(us) / 1000000.0, 6) AS avg_latency_seconds,
  max(us) / 1000000.0 AS max_latency_seconds
FROM lat GROUP BY processing_status ORDER BY total_events DESC, processing_status
