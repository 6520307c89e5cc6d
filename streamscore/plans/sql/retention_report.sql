SELECT received_at::DATE AS received_day, processing_status, count(*) AS total_events,
       sum(strlen(event_payload_text))::BIGINT AS text_bytes
FROM (SELECT DISTINCT ON (raw_event_id) * FROM raw_event_log)
GROUP BY ALL
