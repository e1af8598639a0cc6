WITH arrivals AS (
    SELECT
        vendor_id,
        kafka_timestamp AS arrival,
        arrival - lag(arrival) OVER (PARTITION BY vendor_id ORDER BY arrival) AS silence
    FROM $decoded_messages
    WHERE vendor_id IS NOT NULL
), numbered AS (
    SELECT
        *,
        count(*) FILTER (silence > INTERVAL 30 MINUTE)
            OVER (PARTITION BY vendor_id ORDER BY arrival) AS session_no
    FROM arrivals
)
SELECT
    vendor_id,
    min(arrival) AS session_start,
    max(arrival) AS last_arrival,
    count(*) AS message_count
FROM numbered
GROUP BY vendor_id, session_no
