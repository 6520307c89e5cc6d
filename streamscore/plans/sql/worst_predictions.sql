-- KPI 7: the ten largest stored errors among detailed predictions, ties by id.
SELECT f.prediction_id, c.country_name, f.source_year, f.actual_score, f.predicted_score, f.prediction_error, f.prediction_timestamp
FROM prediction_facts f
JOIN (SELECT DISTINCT raw_event_id FROM raw_event_log) r ON f.raw_event_id = r.raw_event_id
JOIN country_dim c ON f.country_id = c.country_id
JOIN date_dim d ON f.date_id = d.date_id
ORDER BY f.prediction_error DESC, f.prediction_id LIMIT 10
