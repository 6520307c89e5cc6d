-- Per exact country name and source year of detailed facts: count, 4-place means, signed bias.
WITH detail AS (
  SELECT c.country_name, f.source_year, f.actual_score, f.predicted_score FROM prediction_facts f
  JOIN (SELECT DISTINCT raw_event_id FROM raw_event_log) r ON f.raw_event_id = r.raw_event_id
  JOIN country_dim c ON f.country_id = c.country_id
  JOIN date_dim d ON f.date_id = d.date_id)
SELECT country_name, source_year, count(*)::BIGINT AS total_predictions,
  sign(sum(actual_score)) * ((20 * abs(CAST(sum(actual_score) * 1000 AS HUGEINT)) + count(*)) // (2 * count(*)))::DOUBLE / 10000 AS avg_actual_score,
  sign(sum(predicted_score)) * ((20 * abs(CAST(sum(predicted_score) * 1000 AS HUGEINT)) + count(*)) // (2 * count(*)))::DOUBLE / 10000 AS avg_predicted_score,
  (CAST(sum(predicted_score) * 1000 AS HUGEINT))::DOUBLE / 1000 / count(*) - (CAST(sum(actual_score) * 1000 AS HUGEINT))::DOUBLE / 1000 / count(*) AS prediction_bias
FROM detail GROUP BY country_name, source_year ORDER BY country_name, source_year
