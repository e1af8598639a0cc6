SELECT
    vendor_id,
    date_trunc('hour', kafka_timestamp) - to_hours(hours_back) AS window_start,
    count(*) AS message_count,
    count(*) FILTER (is_anomaly) AS anomaly_count,
    message_count >= 10 AND anomaly_count * 5 > message_count AS is_alert
FROM (SELECT *, unnest(range(6)) AS hours_back FROM $flagged_trips)
GROUP BY 1, 2
