-- First twenty countries of the ranking with count and 4-place mean error.
WITH detail AS (
  SELECT f.*, c.country_name, d.full_date, d.year AS prediction_year, r.processing_status, r.event_payload
  FROM prediction_facts f
  JOIN (SELECT DISTINCT ON (raw_event_id) raw_event_id, processing_status, event_payload FROM raw_event_log) r ON f.raw_event_id = r.raw_event_id
  JOIN country_dim c ON f.country_id = c.country_id
  JOIN date_dim d ON f.date_id = d.date_id)
SELECT country_name, count(*)::BIGINT AS total_predictions,
  sign(sum(prediction_error)) * ((20 * abs(CAST(sum(prediction_error) * 1000 AS HUGEINT)) + count(*)) // (2 * count(*)))::DOUBLE / 10000 AS avg_prediction_error
FROM detail GROUP BY country_name ORDER BY total_predictions DESC, avg_prediction_error DESC, country_name LIMIT 20
