SELECT
    coalesce(nullif(pu_borough, ''), 'Unknown') AS borough,
    printf('%.2f', sum(coalesce(total_amount::DOUBLE, 0)))::DOUBLE AS total_revenue,
    printf('%.2f', sum(coalesce(fare_amount::DOUBLE, 0)))::DOUBLE AS total_fares,
    printf('%.2f', sum(coalesce(tip_amount::DOUBLE, 0)))::DOUBLE AS total_tips,
    count(*) AS trip_count,
    printf('%.2f', sum(total_amount::DOUBLE) / count(*))::DOUBLE AS avg_revenue_per_trip
FROM (FROM stored_trips UNION ALL BY NAME FROM $joined_trips)
GROUP BY 1
