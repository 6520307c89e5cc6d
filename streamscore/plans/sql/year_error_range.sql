-- KPI 6: per source year count, 4-place mean error and error range.
SELECT source_year, count(*)::BIGINT AS total_predictions,
  sign(sum(prediction_error)) * ((20 * abs(CAST(sum(prediction_error) * 1000 AS HUGEINT)) + count(*)) // (2 * count(*)))::DOUBLE / 10000 AS avg_prediction_error,
  min(prediction_error) AS min_prediction_error, max(prediction_error) AS max_prediction_error
FROM prediction_facts GROUP BY source_year ORDER BY source_year
