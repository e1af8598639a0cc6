WITH records AS (
    SELECT
        *,
        (
            vendor_id, pickup_datetime, dropoff_datetime,
            pu_location_id, do_location_id, trip_distance
        ) AS trip
    FROM (
        SELECT DISTINCT 'stored_trips' AS source_table, * FROM stored_trips
        UNION ALL BY NAME
        SELECT DISTINCT 'stored_anomalies' AS source_table, * FROM stored_anomalies
        UNION ALL BY NAME
        SELECT 'trip_messages' AS source_table, * FROM $flagged_trips
    )
), in_turn AS (
    SELECT
        *,
        row_number() OVER history AS turn,
        count(*) OVER (PARTITION BY trip) AS turns,
        lag(records) OVER history AS was
    FROM records
    WINDOW history AS (
        PARTITION BY trip ORDER BY source_table = 'trip_messages', msg_offset, source_table DESC
    )
), compared AS (
    SELECT
        *,
        concat_ws(
            ',',
            if(passenger_count IS DISTINCT FROM was.passenger_count, 'passenger_count', NULL),
            if(rate_code_id IS DISTINCT FROM was.rate_code_id, 'rate_code_id', NULL),
            if(store_and_fwd_flag IS DISTINCT FROM was.store_and_fwd_flag,
                'store_and_fwd_flag', NULL),
            if(payment_type IS DISTINCT FROM was.payment_type, 'payment_type', NULL),
            if(fare_amount IS DISTINCT FROM was.fare_amount, 'fare_amount', NULL),
            if(extra IS DISTINCT FROM was.extra, 'extra', NULL),
            if(mta_tax IS DISTINCT FROM was.mta_tax, 'mta_tax', NULL),
            if(tip_amount IS DISTINCT FROM was.tip_amount, 'tip_amount', NULL),
            if(tolls_amount IS DISTINCT FROM was.tolls_amount, 'tolls_amount', NULL),
            if(improvement_surcharge IS DISTINCT FROM was.improvement_surcharge,
                'improvement_surcharge', NULL),
            if(total_amount IS DISTINCT FROM was.total_amount, 'total_amount', NULL),
            if(congestion_surcharge IS DISTINCT FROM was.congestion_surcharge,
                'congestion_surcharge', NULL)
        ) AS changes
    FROM in_turn
)
SELECT
    source_table,
    msg_offset,
    (row_number() OVER versions)::INT AS version_no,
    coalesce(lead(turn) OVER versions, turns + 1) - turn AS record_count,
    kafka_timestamp AS valid_from,
    lead(kafka_timestamp) OVER versions AS valid_to,
    total_amount,
    if(turn > 1, changes, NULL) AS changed_fields
FROM compared
WHERE turn = 1 OR changes <> ''
WINDOW versions AS (PARTITION BY trip ORDER BY turn)
