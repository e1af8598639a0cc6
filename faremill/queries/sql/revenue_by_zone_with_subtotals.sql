WITH named AS (
    SELECT
        coalesce(nullif(zone.borough, ''), 'Unknown') AS borough,
        coalesce(nullif(zone.service_zone, ''), 'Unknown') AS service_zone,
        pu_location_id AS location_id,
        total_amount::DOUBLE AS total,
        coalesce(tip_amount::DOUBLE, 0) AS tip
    FROM stored_trips LEFT JOIN zone_lookup AS zone ON zone.location_id = pu_location_id
)
SELECT
    CASE grouping(borough, service_zone, location_id)
        WHEN 0 THEN 'zone' WHEN 1 THEN 'service_zone' WHEN 3 THEN 'borough' ELSE 'city'
    END AS row_kind,
    borough,
    service_zone,
    location_id,
    count(*) AS trip_count,
    sum(total) AS total_revenue,
    sum(tip) AS total_tips
FROM named
GROUP BY ROLLUP (borough, service_zone, location_id)
HAVING count(*) > 0
