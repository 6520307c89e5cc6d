-- KPI 2: per exact country name, count and three 4-place means, busiest first.
WITH detail AS (
  SELECT c.country_name, f.actual_score, f.predicted_score, f.prediction_error FROM prediction_facts f
  JOIN (SELECT DISTINCT raw_event_id FROM raw_event_log) r ON f.raw_event_id = r.raw_event_id
  JOIN country_dim c ON f.country_id = c.country_id
  JOIN date_dim d ON f.date_id = d.date_id),
agg AS (
  SELECT country_name, count(*)::BIGINT AS total_predictions,
    sign(sum(actual_score)) * ((20 * abs(CAST(sum(actual_score) * 1000 AS HUGEINT)) + count(*)) // (2 * count(*)))::DOUBLE / 10000 AS avg_actual_score,
    sign(sum(predicted_score)) * ((20 * abs(CAST(sum(predicted_score) * 1000 AS HUGEINT)) + count(*)) // (2 * count(*)))::DOUBLE / 10000 AS avg_predicted_score,
    sign(sum(prediction_error)) * ((20 * abs(CAST(sum(prediction_error) * 1000 AS HUGEINT)) + count(*)) // (2 * count(*)))::DOUBLE / 10000 AS avg_prediction_error
  FROM detail GROUP BY country_name)
SELECT * FROM agg ORDER BY total_predictions DESC, avg_prediction_error DESC, country_name
