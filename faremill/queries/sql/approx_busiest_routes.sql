SELECT
    pu_location_id,
    do_location_id,
    count(*) AS trip_estimate,
    sum(count(*)) OVER ()::BIGINT AS total_trips
FROM $flagged_trips
WHERE NOT is_anomaly
GROUP BY 1, 2
QUALIFY trip_estimate >= total_trips * 0.0015::DOUBLE
