-- VALID raw events that no fact references.
SELECT count(DISTINCT r.raw_event_id)::BIGINT AS valid_events_without_prediction
FROM raw_event_log r
WHERE r.processing_status = 'VALID'
  AND NOT EXISTS (SELECT 1 FROM prediction_facts f WHERE f.raw_event_id = r.raw_event_id)
