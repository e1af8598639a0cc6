SELECT
    vendor_id,
    coalesce(store_and_fwd_flag = 'Y', false) AS was_held,
    CASE
        WHEN delay < 0 THEN 'negative'
        WHEN delay <= 60 THEN 'minute'
        WHEN delay <= 3600 THEN 'hour'
        WHEN delay <= 86400 THEN 'day'
        ELSE 'longer'
    END AS delay_band,
    count(*) AS trip_count,
    avg(delay) AS avg_delay_s,
    max(delay) AS max_delay_s
FROM (
    SELECT *, date_diff('microsecond', dropoff_ts, kafka_timestamp) / 1e6 AS delay
    FROM stored_trips
    WHERE dropoff_ts IS NOT NULL
)
GROUP BY 1, 2, 3
