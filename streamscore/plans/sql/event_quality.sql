-- KPI 5: distinct raw events per status and their share, two places.
WITH raw AS (SELECT DISTINCT ON (raw_event_id) raw_event_id, processing_status FROM raw_event_log),
counts AS (SELECT processing_status, count(*)::BIGINT AS total_events FROM raw GROUP BY processing_status)
SELECT processing_status, total_events,
  ((2 * 10000 * total_events + (SELECT sum(total_events) FROM counts)) // (2 * (SELECT sum(total_events) FROM counts)))::DOUBLE / 100 AS percentage
FROM counts ORDER BY total_events DESC, processing_status
