SELECT
    coalesce(nullif(pu_borough, ''), 'Unknown') AS borough,
    payment_type,
    count(*) AS trip_count,
    count(tip_pct) AS known_count,
    count(*) FILTER (tip_pct > 0) AS tipped_count,
    avg(tip_pct) AS avg_tip_pct,
    median(tip_pct) AS median_tip_pct
FROM stored_trips
GROUP BY 1, 2
