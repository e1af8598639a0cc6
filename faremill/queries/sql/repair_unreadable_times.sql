WITH parsed AS (
    SELECT DISTINCT
        msg_offset,
        pickup_ts AS stored_pickup,
        dropoff_ts AS stored_dropoff,
        [
            CASE
                WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
                    THEN try_strptime(text, '%m/%d/%Y %H:%M')
                WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d')
                    THEN try_strptime(text, '%m/%d/%Y %H:%M:%S')
                WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4} \d\d?:\d\d [AP]M')
                    THEN try_strptime(text, '%m/%d/%Y %I:%M %p')
                WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d')
                    THEN try_strptime(replace(text, 'T', ' '), '%Y-%m-%d %H:%M:%S')
            END
            FOR text IN [trim(pickup_datetime, ' '), trim(dropoff_datetime, ' ')]
        ] AS times
    FROM stored_trips
    WHERE pickup_ts IS NULL OR dropoff_ts IS NULL
)
SELECT
    msg_offset,
    coalesce(stored_pickup, times[1]) AS pickup_ts,
    coalesce(stored_dropoff, times[2]) AS dropoff_ts,
    date_diff('microsecond', pickup_ts, dropoff_ts) / 6e7 AS trip_duration_min,
    CASE
        WHEN trip_duration_min IS NULL THEN 'unreadable'
        WHEN trip_duration_min > 180 OR trip_duration_min < 1 THEN 'anomalous'
        ELSE 'normal'
    END AS status
FROM parsed
