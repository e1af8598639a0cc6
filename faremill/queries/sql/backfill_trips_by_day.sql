SELECT
    pickup_ts::DATE AS pickup_date,
    count(*) AS trip_count,
    sum(total_amount::DOUBLE) AS total_revenue,
    count(*) - count(pu_borough) AS unlocated_count,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset
FROM $joined_trips
GROUP BY 1
