WITH labelled AS (
    SELECT coalesce(nullif(zone.borough, ''), 'Unknown') AS borough, unnest(labels) AS anomaly_type
    FROM $labelled_anomalies LEFT JOIN zone_lookup AS zone ON location_id = pu_location_id
), report(row_kind, borough, anomaly_type, count) AS (
    SELECT 'detail', borough, anomaly_type, count(*) FROM labelled GROUP BY 2, 3
    UNION ALL
    SELECT 'subtotal', borough, NULL, count(*) FROM labelled GROUP BY 2
    UNION ALL
    SELECT 'grand_total', NULL, NULL, count(*) FROM stored_anomalies
)
SELECT
    row_number() OVER (ORDER BY borough NULLS LAST, row_kind, count DESC, anomaly_type)::INT
        AS position,
    *
FROM report
