WITH trips AS (
    SELECT DISTINCT msg_offset, pu_location_id, do_location_id, fare_amount
    FROM stored_trips
    WHERE isfinite(fare_amount)
), routes AS (
    SELECT
        pu_location_id,
        do_location_id,
        count(*) AS route_trips,
        list_sort(list(fare_amount::DOUBLE))[(route_trips + 3) // 4] AS q1,
        list_sort(list(fare_amount::DOUBLE))[(3 * route_trips + 3) // 4] AS q3
    FROM trips
    GROUP BY 1, 2
    HAVING count(*) >= 5
)
SELECT *, if(fare_amount > q3, 'high', 'low') AS direction
FROM trips JOIN routes USING (pu_location_id, do_location_id)
WHERE fare_amount::DOUBLE NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
