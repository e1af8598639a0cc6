WITH bounds AS (
    SELECT min(msg_offset) AS lowest, max(msg_offset) AS highest FROM trip_messages
)
SELECT
    (row_number() OVER (ORDER BY min(msg_offset)))::INT AS batch_no,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    count(*) AS message_count,
    count(*) FILTER (NOT is_anomaly) AS normal_count,
    count(*) FILTER (is_anomaly) AS anomaly_count,
    count(*) FILTER (is_anomaly IS NULL) AS dropped_count,
    min(highest - msg_offset) AS offset_lag
FROM trip_messages LEFT JOIN $flagged_trips USING (msg_offset), bounds
GROUP BY (msg_offset - lowest) // ((highest - lowest + 4) // 4)
