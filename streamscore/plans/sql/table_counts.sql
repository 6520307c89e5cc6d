-- Row counts of the four warehouse tables; raw events count distinct ids.
SELECT 'raw_happiness_events' AS table_name, count(DISTINCT raw_event_id)::BIGINT AS rows FROM raw_event_log
UNION ALL SELECT 'dim_country', count(*)::BIGINT FROM country_dim
UNION ALL SELECT 'dim_date', count(*)::BIGINT FROM date_dim
UNION ALL SELECT 'fact_predictions', count(*)::BIGINT FROM prediction_facts
