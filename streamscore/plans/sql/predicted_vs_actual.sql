-- KPI 3: every detailed prediction, newest first.
WITH detail AS (
  SELECT f.*, c.country_name, d.full_date, d.year AS prediction_year, r.processing_status, r.event_payload
  FROM prediction_facts f
  JOIN (SELECT DISTINCT ON (raw_event_id) raw_event_id, processing_status, event_payload FROM raw_event_log) r ON f.raw_event_id = r.raw_event_id
  JOIN country_dim c ON f.country_id = c.country_id
  JOIN date_dim d ON f.date_id = d.date_id)
SELECT prediction_id, country_name, source_year, actual_score, predicted_score, prediction_error, prediction_timestamp
FROM detail ORDER BY prediction_timestamp DESC, prediction_id DESC
