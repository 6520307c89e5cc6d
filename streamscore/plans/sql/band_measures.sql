-- Low, medium and high band counts per exact country name of detailed predictions.
SELECT c.country_name,
  count(*) FILTER (WHERE f.prediction_error <= 0.25)::BIGINT AS low_error_predictions,
  count(*) FILTER (WHERE f.prediction_error > 0.25 AND f.prediction_error <= 0.75)::BIGINT AS medium_error_predictions,
  count(*) FILTER (WHERE f.prediction_error > 0.75)::BIGINT AS high_error_predictions
FROM prediction_facts f
JOIN (SELECT DISTINCT raw_event_id FROM raw_event_log) r ON f.raw_event_id = r.raw_event_id
JOIN country_dim c ON f.country_id = c.country_id
JOIN date_dim d ON f.date_id = d.date_id
GROUP BY c.country_name
