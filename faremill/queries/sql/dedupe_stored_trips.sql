SELECT
    min(msg_offset) AS msg_offset,
    arg_min(kafka_timestamp, msg_offset) AS kafka_timestamp,
    total_amount,
    count(*) AS row_count,
    count(DISTINCT msg_offset) AS message_count
FROM stored_trips
GROUP BY
    vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, rate_code_id,
    store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax,
    tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge
