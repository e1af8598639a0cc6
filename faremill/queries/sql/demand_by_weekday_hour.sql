SELECT
    coalesce(nullif(pu_borough, ''), 'Unknown') AS borough,
    isodow(pickup_ts)::INT AS weekday,
    hour(pickup_ts)::INT AS pickup_hour,
    count(*) AS trip_count,
    sum(passenger_count)::BIGINT AS passengers,
    avg(fare_amount::DOUBLE) AS avg_fare,
    60 * sum(trip_distance::DOUBLE) FILTER (timed) / sum(trip_duration_min) FILTER (timed)
        AS speed_mph
FROM (SELECT *, isfinite(trip_duration_min) AND trip_duration_min > 0 AS timed FROM stored_trips)
WHERE pickup_ts IS NOT NULL
GROUP BY 1, 2, 3
