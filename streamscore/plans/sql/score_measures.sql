-- Total and unrounded means of error, actual and predicted score of the detail.
WITH detail AS (
  SELECT f.*, c.country_name, d.full_date, d.year AS prediction_year, r.processing_status, r.event_payload
  FROM prediction_facts f
  JOIN (SELECT DISTINCT ON (raw_event_id) raw_event_id, processing_status, event_payload FROM raw_event_log) r ON f.raw_event_id = r.raw_event_id
  JOIN country_dim c ON f.country_id = c.country_id
  JOIN date_dim d ON f.date_id = d.date_id)
SELECT count(*)::BIGINT AS total_predictions,
  (CAST(sum(prediction_error) * 1000 AS HUGEINT))::DOUBLE / 1000 / nullif(count(*), 0) AS average_prediction_error,
  (CAST(sum(actual_score) * 1000 AS HUGEINT))::DOUBLE / 1000 / nullif(count(*), 0) AS average_actual_score,
  (CAST(sum(predicted_score) * 1000 AS HUGEINT))::DOUBLE / 1000 / nullif(count(*), 0) AS average_predicted_score
FROM detail
