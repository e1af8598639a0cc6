WITH ends(location_id, instant, is_pickup) AS (
    SELECT pu_location_id, pickup_ts, true FROM stored_trips
    UNION ALL
    SELECT do_location_id, dropoff_ts, false FROM stored_trips
), hourly AS (
    SELECT
        location_id,
        date_trunc('hour', instant) AS hour_start,
        count(*) FILTER (is_pickup) AS pickup_count,
        count(*) FILTER (NOT is_pickup) AS dropoff_count,
        dropoff_count - pickup_count AS net_inflow
    FROM ends
    WHERE instant IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    *,
    sum(net_inflow) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start)::BIGINT
        AS running_net
FROM hourly
