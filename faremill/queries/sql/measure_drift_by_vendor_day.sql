WITH measured AS (
    FROM (
        UNPIVOT (
            FROM stored_trips
            UNION ALL BY NAME FROM stored_anomalies
            UNION ALL BY NAME SELECT *, kafka_timestamp::DATE AS arrival_date FROM $flagged_trips
        )
        ON fare_amount, trip_distance, passenger_count, tip_amount, total_amount, trip_duration_min
        INTO NAME measure VALUE value
    )
    SELECT vendor_id, arrival_date, measure, value, count(*) AS n
    WHERE isfinite(value)
    GROUP BY ALL
), both_sides AS (
    SELECT *, true AS is_day FROM measured WHERE arrival_date IS NOT NULL
    UNION ALL
    SELECT days.*, value, n, false
    FROM (SELECT DISTINCT vendor_id, arrival_date, measure FROM measured) AS days
    JOIN measured USING (vendor_id, measure)
    WHERE days.arrival_date IS NOT NULL AND measured.arrival_date IS NULL
), shares AS (
    SELECT
        *,
        sum(n * is_day::INT) OVER up_to / sum(n * is_day::INT) OVER series AS day_share,
        sum(n * (NOT is_day)::INT) OVER up_to
            / nullif(sum(n * (NOT is_day)::INT) OVER series, 0) AS history_share
    FROM both_sides
    WINDOW
        series AS (PARTITION BY vendor_id, arrival_date, measure),
        up_to AS (PARTITION BY vendor_id, arrival_date, measure ORDER BY value)
)
SELECT
    vendor_id,
    arrival_date,
    measure,
    sum(n * is_day::INT)::BIGINT AS day_count,
    sum(n * (NOT is_day)::INT)::BIGINT AS history_count,
    max(abs(day_share - history_share)) AS ks_distance
FROM shares
GROUP BY ALL
