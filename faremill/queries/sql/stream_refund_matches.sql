WITH trips AS $flagged_trips
SELECT
    refund.msg_offset AS refund_offset,
    original.msg_offset AS original_offset,
    original.total_amount,
    date_diff('microsecond', original.kafka_timestamp, refund.kafka_timestamp) / 1e6 AS delay_s
FROM trips AS refund
JOIN trips AS original USING (
    vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, trip_distance
)
WHERE refund.fare_amount < 0 AND NOT original.is_anomaly
    AND original.fare_amount = -refund.fare_amount
    AND original.total_amount = -refund.total_amount
    AND abs(delay_s) <= 86400
