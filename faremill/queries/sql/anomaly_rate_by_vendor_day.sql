WITH arrivals(vendor_id, arrival_date, anomalous) AS (
    SELECT vendor_id, kafka_timestamp::DATE, 0 FROM stored_trips
    UNION ALL
    SELECT vendor_id, kafka_timestamp::DATE, 1 FROM stored_anomalies
)
SELECT
    vendor_id,
    arrival_date,
    count(*) FILTER (anomalous = 0) AS normal_count,
    count(*) FILTER (anomalous = 1) AS anomaly_count,
    avg(anomalous) AS anomaly_rate,
    day_rate
FROM arrivals
JOIN (SELECT arrival_date, avg(anomalous) AS day_rate FROM arrivals GROUP BY 1) USING (arrival_date)
GROUP BY ALL
