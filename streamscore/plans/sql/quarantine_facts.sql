WITH judged AS (
  SELECT prediction_id, raw_event_id, concat_ws(',',
    CASE WHEN raw_event_id IN (SELECT raw_event_id FROM raw_event_log) THEN NULL ELSE 'orphan_raw' END,
    CASE WHEN country_id IN (SELECT country_id FROM country_dim) THEN NULL ELSE 'orphan_country' END,
    CASE WHEN date_id IN (SELECT date_id FROM date_dim) THEN NULL ELSE 'orphan_date' END,
    CASE WHEN source_year BETWEEN 2015 AND 2019 THEN NULL ELSE 'source_year' END,
    CASE WHEN actual_score BETWEEN 0 AND 10 THEN NULL ELSE 'actual_score' END,
    CASE WHEN predicted_score BETWEEN 0 AND 10 THEN NULL ELSE 'predicted_score' END,
    CASE WHEN prediction_error >= 0 THEN NULL ELSE 'prediction_error' END) AS broken
  FROM prediction_facts),
named AS (
  SELECT prediction_id, raw_event_id, CASE
    WHEN broken <> '' THEN broken
    WHEN prediction_id > min(prediction_id) FILTER (WHERE broken = '') OVER (PARTITION BY raw_event_id) THEN 'fact_raw_event'
    END AS breaches
  FROM judged)
SELECT prediction_id, raw_event_id, breaches IS NULL AS accepted, breaches
FROM named
