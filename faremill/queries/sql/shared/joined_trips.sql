-- The normal trips of the topic with the names of both ends.
SELECT
    trip.* EXCLUDE (is_anomaly),
    nullif(origin.borough, '') AS pu_borough,
    nullif(origin.zone_name, '') AS pu_zone,
    nullif(destination.borough, '') AS do_borough,
    nullif(destination.zone_name, '') AS do_zone
FROM $flagged_trips AS trip
LEFT JOIN zone_lookup AS origin ON origin.location_id = pu_location_id
LEFT JOIN zone_lookup AS destination ON destination.location_id = do_location_id
WHERE NOT is_anomaly
