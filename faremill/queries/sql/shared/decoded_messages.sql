-- Every message with its 18 fields; doc is null unless the payload is a JSON object.
WITH texts AS (
    SELECT *, try(decode(payload)) AS text FROM trip_messages
), objects AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS doc FROM texts
), members AS (
    SELECT
        *,
        [
            CASE WHEN json_type(m) IN ('BIGINT', 'UBIGINT') THEN try_cast(m::VARCHAR AS INT) END
            FOR m IN json_extract(doc, [
                'vendor_id', 'passenger_count', 'rate_code_id',
                'pu_location_id', 'do_location_id', 'payment_type'
            ])
        ] AS ints,
        [
            CASE
                WHEN json_type(m) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    OR m::VARCHAR IN ('"NaN"', '"Infinity"', '"-Infinity"')
                THEN trim(m::VARCHAR, '"')::FLOAT
            END
            FOR m IN json_extract(doc, [
                'trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
                'improvement_surcharge', 'total_amount', 'congestion_surcharge'
            ])
        ] AS floats,
        [
            CASE WHEN json_type(m) = 'VARCHAR' THEN m ->> '$$' END
            FOR m IN json_extract(doc, [
                'pickup_datetime', 'dropoff_datetime', 'store_and_fwd_flag'
            ])
        ] AS strings
    FROM objects
)
SELECT
    msg_offset,
    ints[1] AS vendor_id,
    strings[1] AS pickup_datetime,
    strings[2] AS dropoff_datetime,
    ints[2] AS passenger_count,
    floats[1] AS trip_distance,
    ints[3] AS rate_code_id,
    strings[3] AS store_and_fwd_flag,
    ints[4] AS pu_location_id,
    ints[5] AS do_location_id,
    ints[6] AS payment_type,
    floats[2] AS fare_amount,
    floats[3] AS extra,
    floats[4] AS mta_tax,
    floats[5] AS tip_amount,
    floats[6] AS tolls_amount,
    floats[7] AS improvement_surcharge,
    floats[8] AS total_amount,
    floats[9] AS congestion_surcharge,
    kafka_timestamp,
    payload,
    doc
FROM members
