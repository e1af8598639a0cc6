WITH trips AS (
    SELECT
        coalesce(nullif(pu_borough, ''), 'Unknown') AS borough,
        date_trunc('hour', pickup_ts) AS window_start,
        kafka_timestamp > window_start + INTERVAL 3 HOUR AS late,
        total_amount::DOUBLE AS total
    FROM $joined_trips
    WHERE pickup_ts IS NOT NULL
)
SELECT
    borough,
    window_start,
    count(*) FILTER (NOT late) AS trip_count,
    coalesce(sum(total) FILTER (NOT late), 0) AS revenue,
    count(*) FILTER (late) AS late_count
FROM trips
GROUP BY 1, 2
