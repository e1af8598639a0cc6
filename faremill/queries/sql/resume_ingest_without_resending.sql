WITH lines AS (
    SELECT
        *,
        (
            vendor_id, pickup_datetime, dropoff_datetime, passenger_count, rate_code_id,
            store_and_fwd_flag, pu_location_id, do_location_id, payment_type,
            [
                trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                improvement_surcharge, total_amount, congestion_surcharge
            ]::FLOAT[]
        ) AS trip,
        row_number() OVER (PARTITION BY trip ORDER BY file_name, line_no) AS turn
    FROM $accepted_lines
), published AS (
    SELECT
        (
            vendor_id, pickup_datetime, dropoff_datetime, passenger_count, rate_code_id,
            store_and_fwd_flag, pu_location_id, do_location_id, payment_type,
            [
                trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                improvement_surcharge, total_amount, congestion_surcharge
            ]::FLOAT[]
        ) AS trip,
        count(*) AS copies
    FROM $decoded_messages
    GROUP BY trip
)
SELECT file_name, line_no, vendor_id, pickup_datetime, total_amount::FLOAT AS total_amount
FROM lines LEFT JOIN published USING (trip)
WHERE turn > coalesce(copies, 0)
