-- KPI 1: mean stored error rounded once to four places.
SELECT CASE WHEN count(*) = 0 THEN NULL ELSE sign(sum(prediction_error)) * ((20 * abs(CAST(sum(prediction_error) * 1000 AS HUGEINT)) + count(*)) // (2 * count(*)))::DOUBLE / 10000 END AS average_prediction_error
FROM prediction_facts
