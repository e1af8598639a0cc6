SELECT
    msg_offset + 1 AS first_missing,
    lead(msg_offset) OVER in_order - 1 AS last_missing,
    last_missing - msg_offset AS missing_count,
    kafka_timestamp AS before_ts,
    lead(kafka_timestamp) OVER in_order AS after_ts
FROM trip_messages
WINDOW in_order AS (ORDER BY msg_offset)
QUALIFY missing_count > 0
