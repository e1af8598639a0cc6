SELECT coalesce(nullif(pu_borough, ''), 'Unknown') AS borough, count(*) AS trip_count
FROM stored_trips
GROUP BY 1
