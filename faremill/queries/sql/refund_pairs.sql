WITH refunds AS (
    SELECT
        *,
        (
            vendor_id, pickup_datetime, dropoff_datetime,
            pu_location_id, do_location_id, trip_distance, -fare_amount, -total_amount
        ) AS charge,
        row_number() OVER (PARTITION BY charge ORDER BY msg_offset) AS turn
    FROM (SELECT DISTINCT * FROM stored_anomalies WHERE fare_amount < 0)
), originals AS (
    SELECT
        *,
        (
            vendor_id, pickup_datetime, dropoff_datetime,
            pu_location_id, do_location_id, trip_distance, fare_amount, total_amount
        ) AS charge,
        row_number() OVER (PARTITION BY charge ORDER BY msg_offset) AS turn
    FROM (SELECT DISTINCT * FROM stored_trips)
)
SELECT
    refunds.msg_offset AS refund_offset,
    originals.msg_offset AS original_offset,
    -refunds.total_amount::DOUBLE AS refunded_amount,
    date_diff('microsecond', originals.kafka_timestamp, refunds.kafka_timestamp) / 1e6 AS delay_s
FROM refunds LEFT JOIN originals USING (charge, turn)
