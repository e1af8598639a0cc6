WITH located AS (
    SELECT
        coalesce(nullif(zone.borough, ''), 'Unknown') AS borough,
        coalesce(nullif(broken, []), ['unknown_anomaly']) AS types
    FROM $labelled_anomalies LEFT JOIN zone_lookup AS zone ON location_id = pu_location_id
)
SELECT borough, anomaly_type, count(*) AS count, borough_rows
FROM (SELECT borough, unnest(types) AS anomaly_type FROM located)
JOIN (SELECT borough, count(*) AS borough_rows FROM located GROUP BY borough) USING (borough)
GROUP BY ALL
