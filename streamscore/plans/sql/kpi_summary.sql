-- Headline KPIs over every fact: exact 4-place means of stored 3-place decimals (integer arithmetic).
SELECT count(*)::BIGINT AS total_predictions,
  CASE WHEN count(*) = 0 THEN NULL ELSE sign(sum(actual_score)) * ((20 * abs(CAST(sum(actual_score) * 1000 AS HUGEINT)) + count(*)) // (2 * count(*)))::DOUBLE / 10000 END AS avg_actual_score,
  CASE WHEN count(*) = 0 THEN NULL ELSE sign(sum(predicted_score)) * ((20 * abs(CAST(sum(predicted_score) * 1000 AS HUGEINT)) + count(*)) // (2 * count(*)))::DOUBLE / 10000 END AS avg_predicted_score,
  CASE WHEN count(*) = 0 THEN NULL ELSE sign(sum(prediction_error)) * ((20 * abs(CAST(sum(prediction_error) * 1000 AS HUGEINT)) + count(*)) // (2 * count(*)))::DOUBLE / 10000 END AS avg_prediction_error,
  min(prediction_error) AS min_prediction_error,
  max(prediction_error) AS max_prediction_error
FROM prediction_facts
