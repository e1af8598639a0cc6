WITH ends(msg_offset, trip_end, location_id, old_borough, old_zone) AS (
    SELECT msg_offset, 'pu', pu_location_id, pu_borough, pu_zone FROM stored_trips
    UNION
    SELECT msg_offset, 'do', do_location_id, do_borough, do_zone FROM stored_trips
)
SELECT
    msg_offset,
    trip_end,
    location_id,
    old_borough,
    nullif(borough, '') AS new_borough,
    old_zone,
    nullif(zone_name, '') AS new_zone
FROM ends LEFT JOIN zone_lookup USING (location_id)
WHERE old_borough IS DISTINCT FROM new_borough OR old_zone IS DISTINCT FROM new_zone
