-- Lowest and highest of all actual and predicted scores of detailed predictions.
WITH detail AS (
  SELECT f.actual_score, f.predicted_score FROM prediction_facts f
  JOIN (SELECT DISTINCT raw_event_id FROM raw_event_log) r ON f.raw_event_id = r.raw_event_id
  JOIN country_dim c ON f.country_id = c.country_id
  JOIN date_dim d ON f.date_id = d.date_id)
SELECT least(min(actual_score), min(predicted_score)) AS min_score,
  greatest(max(actual_score), max(predicted_score)) AS max_score FROM detail
