-- All ten raw-log columns, one row per raw event id.
SELECT DISTINCT ON (raw_event_id) raw_event_id, processing_status, error_message, kafka_topic, kafka_partition,
  kafka_offset, received_at, processed_at, event_payload_text, event_payload
FROM raw_event_log
