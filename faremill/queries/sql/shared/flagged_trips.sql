-- The complete messages with their derived values and is_anomaly.
WITH timed AS (
    SELECT
        * EXCLUDE (payload, doc),
        CASE WHEN regexp_full_match(pickup_datetime, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
            THEN try_strptime(pickup_datetime, '%m/%d/%Y %H:%M') END AS pickup_ts,
        CASE WHEN regexp_full_match(dropoff_datetime, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
            THEN try_strptime(dropoff_datetime, '%m/%d/%Y %H:%M') END AS dropoff_ts
    FROM $decoded_messages
    WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
        AND passenger_count IS NOT NULL
        AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
        AND NOT isnan(trip_distance) AND NOT isnan(fare_amount) AND NOT isnan(total_amount)
)
SELECT
    *,
    date_diff('second', pickup_ts, dropoff_ts) / 60 AS trip_duration_min,
    if(fare_amount > 0, 100 * tip_amount::DOUBLE / fare_amount::DOUBLE, 0) AS tip_pct,
    NOT (
        fare_amount > 0 AND fare_amount <= 500
        AND trip_distance > 0 AND trip_distance <= 100
        AND passenger_count BETWEEN 1 AND 6
        AND coalesce(tip_amount, 0) >= 0 AND total_amount >= 0
        AND coalesce(trip_duration_min, 1) BETWEEN 1 AND 180
    ) AS is_anomaly
FROM timed
