WITH landed AS (
    SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset FROM raw_event_log
    WHERE kafka_topic IS NOT NULL AND kafka_partition IS NOT NULL AND kafka_offset IS NOT NULL),
ahead AS (
    SELECT *, lead(kafka_offset) OVER (PARTITION BY kafka_topic, kafka_partition ORDER BY kafka_offset) AS next
    FROM landed)
SELECT kafka_topic, kafka_partition, kafka_offset + 1 AS first_offset, next - 1 AS last_offset,
       next - kafka_offset - 1 AS lost_messages
FROM ahead WHERE next > kafka_offset + 1
