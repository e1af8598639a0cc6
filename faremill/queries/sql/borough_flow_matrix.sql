SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY pu_borough) AS origin_share
FROM (
    SELECT
        coalesce(nullif(pu_borough, ''), 'Unknown') AS pu_borough,
        coalesce(nullif(do_borough, ''), 'Unknown') AS do_borough,
        count(*) AS trip_count,
        sum(total_amount::DOUBLE) AS total_revenue,
        avg(trip_distance::DOUBLE) AS avg_distance,
        avg(trip_duration_min) AS avg_duration_min
    FROM stored_trips
    GROUP BY 1, 2
)
