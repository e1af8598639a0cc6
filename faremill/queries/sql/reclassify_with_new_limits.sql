WITH judged AS (
    SELECT DISTINCT
        source_table,
        msg_offset,
        len(list_filter([
            fare_amount > 250 AND NOT isnan(fare_amount),
            trip_distance > 60 AND NOT isnan(trip_distance),
            passenger_count > 8,
            trip_duration_min > 240 AND NOT isnan(trip_duration_min),
            fare_amount <= 0,
            trip_distance <= 0,
            passenger_count <= 0,
            tip_amount < 0,
            total_amount < 0,
            trip_duration_min < 1
        ], lambda broken: broken))::INT AS broken_rules
    FROM (
        SELECT 'stored_trips' AS source_table, * FROM stored_trips
        UNION ALL BY NAME
        SELECT 'stored_anomalies' AS source_table, * FROM stored_anomalies
    )
)
SELECT source_table, msg_offset, broken_rules > 0 AS is_anomaly, broken_rules
FROM judged
WHERE is_anomaly = (source_table = 'stored_trips')
