-- Each anomaly with the list of the rules it breaks, and that of its report labels.
SELECT
    *,
    list_filter([
        CASE WHEN fare_amount > 500 AND NOT isnan(fare_amount) THEN 'fare_too_high' END,
        CASE WHEN fare_amount <= 0 THEN 'fare_zero_or_negative' END,
        CASE WHEN trip_distance > 100 AND NOT isnan(trip_distance) THEN 'distance_too_high' END,
        CASE WHEN trip_distance <= 0 THEN 'distance_zero_or_negative' END,
        CASE WHEN passenger_count > 6 THEN 'too_many_passengers' END,
        CASE WHEN passenger_count <= 0 THEN 'no_passengers' END,
        CASE WHEN tip_amount < 0 THEN 'negative_tip' END,
        CASE WHEN total_amount < 0 THEN 'negative_total' END,
        CASE WHEN trip_duration_min > 180 AND NOT isnan(trip_duration_min)
            THEN 'duration_too_long' END,
        CASE WHEN trip_duration_min < 1 THEN 'duration_too_short' END
    ], lambda label: label IS NOT NULL) AS broken,
    coalesce(
        nullif(
            [label FOR label IN broken IF label <> 'duration_too_short' OR trip_duration_min > 0],
            []
        ),
        ['unknown_anomaly']
    ) AS labels
FROM $anomalies
