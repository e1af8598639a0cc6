SELECT
    pu_location_id,
    do_location_id,
    trip_count,
    durations[(50 * trip_count + 99) // 100] AS p50_min,
    durations[(90 * trip_count + 99) // 100] AS p90_min,
    durations[(99 * trip_count + 99) // 100] AS p99_min
FROM (
    SELECT
        pu_location_id,
        do_location_id,
        count(*) AS trip_count,
        list_sort(list(trip_duration_min)) AS durations
    FROM stored_trips
    WHERE isfinite(trip_duration_min)
    GROUP BY 1, 2
)
