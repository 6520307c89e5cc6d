-- Every raw event whose status is not VALID, newest first.
SELECT raw_event_id, processing_status, error_message, received_at, event_payload_text
FROM (SELECT DISTINCT ON (raw_event_id) * FROM raw_event_log)
WHERE processing_status IS DISTINCT FROM 'VALID'
ORDER BY received_at DESC, raw_event_id DESC
