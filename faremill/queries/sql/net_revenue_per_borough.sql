WITH refunded AS (
    SELECT DISTINCT
        vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, trip_distance,
        -fare_amount AS fare_amount, -total_amount AS total_amount, true AS is_reversed
    FROM stored_anomalies
    WHERE stored_anomalies.fare_amount < 0
), judged AS (
    SELECT
        coalesce(nullif(pu_borough, ''), 'Unknown') AS borough,
        total_amount::DOUBLE AS total,
        CASE
            WHEN row_number() OVER (versions ORDER BY msg_offset DESC) > 1 THEN 'repeated'
            WHEN bool_or(is_reversed) OVER versions THEN 'refunded'
            ELSE 'net'
        END AS standing
    FROM stored_trips NATURAL LEFT JOIN refunded
    WINDOW versions AS (
        PARTITION BY
            vendor_id, pickup_datetime, dropoff_datetime,
            pu_location_id, do_location_id, trip_distance
    )
)
SELECT
    borough,
    count(*) AS reported_trips,
    sum(total) AS reported_revenue,
    count(*) FILTER (standing = 'refunded') AS refunded_trips,
    coalesce(sum(total) FILTER (standing = 'refunded'), 0) AS refunded_revenue,
    count(*) FILTER (standing = 'net') AS net_trips,
    coalesce(sum(total) FILTER (standing = 'net'), 0) AS net_revenue
FROM judged
GROUP BY borough
