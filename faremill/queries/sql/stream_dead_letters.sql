SELECT
    msg_offset,
    kafka_timestamp,
    octet_length(payload)::INT AS payload_bytes,
    CASE
        WHEN coalesce(payload_bytes, 0) = 0 THEN 'empty'
        WHEN doc IS NULL THEN 'unreadable'
        ELSE 'incomplete'
    END AS reason,
    CASE WHEN doc IS NOT NULL THEN concat_ws(
        ',',
        CASE WHEN vendor_id IS NULL THEN 'vendor_id' END,
        CASE WHEN pickup_datetime IS NULL THEN 'pickup_datetime' END,
        CASE WHEN dropoff_datetime IS NULL THEN 'dropoff_datetime' END,
        CASE WHEN passenger_count IS NULL THEN 'passenger_count' END,
        CASE WHEN isnan(trip_distance) IS NOT FALSE THEN 'trip_distance' END,
        CASE WHEN pu_location_id IS NULL THEN 'pu_location_id' END,
        CASE WHEN do_location_id IS NULL THEN 'do_location_id' END,
        CASE WHEN isnan(fare_amount) IS NOT FALSE THEN 'fare_amount' END,
        CASE WHEN isnan(total_amount) IS NOT FALSE THEN 'total_amount' END
    ) END AS bad_fields
FROM $decoded_messages ANTI JOIN $flagged_trips USING (msg_offset)
