WITH trips AS (
    SELECT
        *,
        len(list_filter([
            fare_amount > 500 AND NOT isnan(fare_amount),
            trip_distance > 100 AND NOT isnan(trip_distance),
            passenger_count > 6,
            trip_duration_min > 180 AND NOT isnan(trip_duration_min),
            fare_amount <= 0,
            trip_distance <= 0,
            passenger_count <= 0,
            tip_amount < 0,
            total_amount < 0,
            trip_duration_min < 1
        ], lambda broken: broken)) AS broken_rules,
        unnest(['fare_too_high', 'distance_too_high', 'too_many_passengers', 'duration_too_long'])
            AS anomaly_type,
        unnest([500, 100, 6, 180]) AS current_limit,
        nullif(unnest([fare_amount, trip_distance, passenger_count, trip_duration_min]), 'NaN')
            AS value
    FROM (FROM stored_trips UNION ALL BY NAME FROM stored_anomalies)
), tried AS (
    SELECT
        *,
        unnest([0.5, 0.75, 1, 1.5, 2]::DOUBLE[]) * current_limit AS upper_limit,
        broken_rules = (value > current_limit)::INT AS passes_the_others
    FROM trips
)
SELECT
    anomaly_type,
    upper_limit,
    count(*) FILTER (value > upper_limit) AS flagged_count,
    count(*) FILTER (value > upper_limit AND passes_the_others) AS sole_count,
    coalesce(sum(total_amount::DOUBLE) FILTER (value > upper_limit AND passes_the_others), 0)
        AS sole_revenue
FROM tried
GROUP BY 1, 2
