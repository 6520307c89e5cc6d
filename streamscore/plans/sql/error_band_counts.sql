-- Detailed predictions per error band, largest band first.
WITH detail AS (
  SELECT f.prediction_error FROM prediction_facts f
  JOIN (SELECT DISTINCT raw_event_id FROM raw_event_log) r ON f.raw_event_id = r.raw_event_id
  JOIN country_dim c ON f.country_id = c.country_id
  JOIN date_dim d ON f.date_id = d.date_id)
SELECT CASE WHEN prediction_error <= 0.25 THEN 'Low error' WHEN prediction_error <= 0.75 THEN 'Medium error' ELSE 'High error' END AS error_band,
  count(*)::BIGINT AS total_predictions
FROM detail GROUP BY 1 ORDER BY total_predictions DESC, error_band
