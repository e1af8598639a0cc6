WITH trips AS (
    SELECT DISTINCT
        msg_offset, coalesce(nullif(pu_borough, ''), 'Unknown') AS borough, pickup_ts, dropoff_ts
    FROM stored_trips
    WHERE dropoff_ts > pickup_ts
), changes(borough, instant, change) AS (
    SELECT borough, pickup_ts, 1 FROM trips
    UNION ALL
    SELECT borough, dropoff_ts, -1 FROM trips
), levels AS (
    SELECT *, sum(change) OVER (PARTITION BY borough ORDER BY instant)::BIGINT AS under_way
    FROM changes
)
SELECT
    borough,
    instant::DATE AS pickup_date,
    count(*) AS trip_count,
    max(under_way) AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels
WHERE change = 1
GROUP BY 1, 2
