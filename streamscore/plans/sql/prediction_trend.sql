-- KPI 4: per minute of prediction time with facts, count and three 4-place means.
SELECT date_trunc('minute', prediction_timestamp) AS prediction_minute, count(*)::BIGINT AS total_predictions,
  sign(sum(actual_score)) * ((20 * abs(CAST(sum(actual_score) * 1000 AS HUGEINT)) + count(*)) // (2 * count(*)))::DOUBLE / 10000 AS avg_actual_score,
  sign(sum(predicted_score)) * ((20 * abs(CAST(sum(predicted_score) * 1000 AS HUGEINT)) + count(*)) // (2 * count(*)))::DOUBLE / 10000 AS avg_predicted_score,
  sign(sum(prediction_error)) * ((20 * abs(CAST(sum(prediction_error) * 1000 AS HUGEINT)) + count(*)) // (2 * count(*)))::DOUBLE / 10000 AS avg_prediction_error
FROM prediction_facts GROUP BY 1 ORDER BY 1
