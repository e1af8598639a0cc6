SELECT
    CASE
        WHEN NOT is_new THEN 'kept'
        WHEN bool_and(is_new) OVER same_trip THEN 'inserted'
        ELSE 'updated'
    END AS outcome,
    msg_offset,
    vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, trip_distance,
    tip_amount,
    total_amount
FROM (
    SELECT *, false AS is_new FROM stored_trips
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM $joined_trips
)
WINDOW same_trip AS (
    PARTITION BY
        vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, trip_distance
)
QUALIFY row_number() OVER (same_trip ORDER BY is_new DESC, msg_offset DESC) = 1
