-- The twenty newest facts by id with their original message text.
SELECT f.prediction_id, f.raw_event_id, r.event_payload_text, f.actual_score, f.predicted_score, f.prediction_error
FROM prediction_facts f
JOIN (SELECT DISTINCT ON (raw_event_id) raw_event_id, event_payload_text FROM raw_event_log) r ON f.raw_event_id = r.raw_event_id
ORDER BY f.prediction_id DESC LIMIT 20
