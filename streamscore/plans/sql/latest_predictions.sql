-- The fifteen newest detailed predictions by id.
SELECT f.prediction_id, f.raw_event_id, c.country_name, f.source_year, r.processing_status, f.prediction_error
FROM prediction_facts f
JOIN (SELECT DISTINCT ON (raw_event_id) raw_event_id, processing_status FROM raw_event_log) r ON f.raw_event_id = r.raw_event_id
JOIN country_dim c ON f.country_id = c.country_id
JOIN date_dim d ON f.date_id = d.date_id
ORDER BY f.prediction_id DESC LIMIT 15
