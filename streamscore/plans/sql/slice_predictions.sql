-- Detail rows for years 2016 and 2018, high errors, VALID status.
WITH detail AS (
  SELECT f.*, c.country_name, d.full_date, d.year AS prediction_year, r.processing_status, r.event_payload
  FROM prediction_facts f
  JOIN (SELECT DISTINCT ON (raw_event_id) raw_event_id, processing_status, event_payload FROM raw_event_log) r ON f.raw_event_id = r.raw_event_id
  JOIN country_dim c ON f.country_id = c.country_id
  JOIN date_dim d ON f.date_id = d.date_id)
SELECT prediction_id, country_name, source_year,
  CASE WHEN prediction_error <= 0.25 THEN 'Low error' WHEN prediction_error <= 0.75 THEN 'Medium error' ELSE 'High error' END AS error_band,
  processing_status, prediction_error
FROM detail WHERE source_year IN (2016, 2018) AND prediction_error > 0.75 AND processing_status = 'VALID'
