WITH routes AS (
    SELECT
        coalesce(nullif(zone.borough, ''), 'Unknown') AS borough,
        pu_location_id,
        do_location_id,
        nullif(zone.zone_name, '') AS pu_zone,
        nullif(destination.zone_name, '') AS do_zone,
        count(*) AS trip_count,
        sum(total_amount::DOUBLE) AS total_revenue
    FROM stored_trips
    LEFT JOIN zone_lookup AS zone ON zone.location_id = pu_location_id
    LEFT JOIN zone_lookup AS destination ON destination.location_id = do_location_id
    GROUP BY 1, 2, 3, 4, 5
)
SELECT
    borough,
    row_number() OVER (
        PARTITION BY borough ORDER BY trip_count DESC, pu_location_id, do_location_id
    )::INT AS route_rank,
    * EXCLUDE (borough)
FROM routes
QUALIFY route_rank <= 10
