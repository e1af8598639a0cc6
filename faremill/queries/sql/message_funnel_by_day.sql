SELECT
    message.kafka_timestamp::DATE AS arrival_date,
    count(*) AS received_count,
    count(*) - count(doc) AS unreadable_count,
    count(doc) - count(is_anomaly) AS incomplete_count,
    count(*) FILTER (is_anomaly) AS anomaly_count,
    count(*) FILTER (NOT is_anomaly) AS normal_count,
    count(*) FILTER (NOT is_anomaly AND trip_duration_min IS NULL) AS untimed_count
FROM $decoded_messages AS message LEFT JOIN $flagged_trips USING (msg_offset)
GROUP BY 1
