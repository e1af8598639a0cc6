WITH ends AS (
    SELECT *, unnest(list_distinct([pu_location_id, do_location_id])) AS location_id
    FROM (FROM stored_trips UNION ALL BY NAME FROM stored_anomalies)
)
SELECT
    location_id,
    count(*) FILTER (location_id = pu_location_id) AS pickup_count,
    count(*) FILTER (location_id = do_location_id) AS dropoff_count,
    count(*) AS trip_count,
    min(kafka_timestamp) AS first_seen,
    max(kafka_timestamp) AS last_seen
FROM ends ANTI JOIN zone_lookup USING (location_id)
GROUP BY location_id
