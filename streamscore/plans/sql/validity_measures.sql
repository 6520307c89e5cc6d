-- Valid and invalid distinct raw events (RECEIVED counts as invalid) and the valid fraction.
WITH raw AS (SELECT DISTINCT ON (raw_event_id) raw_event_id, processing_status FROM raw_event_log)
SELECT count(*) FILTER (WHERE processing_status = 'VALID')::BIGINT AS valid_events,
  count(*) FILTER (WHERE processing_status IS DISTINCT FROM 'VALID')::BIGINT AS invalid_events,
  CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE processing_status = 'VALID'))::DOUBLE / count(*) END AS valid_event_rate
FROM raw
