-- One row per data line and trip field: its trimmed cell, and the reason if it fails.
WITH fields(field_no, field, header, form) AS (
    VALUES
        (1, 'vendor_id', 'VendorID', 'integer'),
        (2, 'pickup_datetime', 'tpep_pickup_datetime', 'text'),
        (3, 'dropoff_datetime', 'tpep_dropoff_datetime', 'text'),
        (4, 'passenger_count', 'passenger_count', 'truncated'),
        (5, 'trip_distance', 'trip_distance', 'decimal'),
        (6, 'rate_code_id', 'RatecodeID', 'truncated'),
        (7, 'store_and_fwd_flag', 'store_and_fwd_flag', 'text'),
        (8, 'pu_location_id', 'PULocationID', 'integer'),
        (9, 'do_location_id', 'DOLocationID', 'integer'),
        (10, 'payment_type', 'payment_type', 'integer'),
        (11, 'fare_amount', 'fare_amount', 'decimal'),
        (12, 'extra', 'extra', 'decimal'),
        (13, 'mta_tax', 'mta_tax', 'decimal'),
        (14, 'tip_amount', 'tip_amount', 'decimal'),
        (15, 'tolls_amount', 'tolls_amount', 'decimal'),
        (16, 'improvement_surcharge', 'improvement_surcharge', 'decimal'),
        (17, 'total_amount', 'total_amount', 'decimal'),
        (18, 'congestion_surcharge', 'congestion_surcharge', 'decimal')
), lines AS (
    SELECT
        file_name,
        line_no,
        regexp_replace(line_text, '^[[:space:]]+|[[:space:]]+\z', '', 'g') AS trimmed,
        if(trimmed LIKE '"%' AND trimmed LIKE '%"', trimmed[2:-2], trimmed) AS body,
        string_split(body, chr(9)) AS cells
    FROM trip_file_lines
), headers AS (
    SELECT file_name, min(line_no) AS header_no, arg_min(cells, line_no) AS names
    FROM lines
    GROUP BY file_name
), layouts AS (
    SELECT *, len(names) + 1 - list_position(list_reverse(names), header) AS place
    FROM headers, fields
), found AS (
    SELECT
        file_name, line_no, field_no, field, form, place,
        if(field_no = 18, coalesce(nullif(cells[place], ''), '0'), cells[place]) AS raw,
        regexp_replace(raw, '^[[:space:]]+|[[:space:]]+\z', '', 'g') AS cell
    FROM lines JOIN layouts USING (file_name)
    WHERE line_no > header_no AND body <> ''
)
SELECT
    file_name, line_no, field_no, field, cell,
    CASE
        WHEN cell IS NULL THEN if(place IS NULL, 'no_column', 'short_line')
        WHEN form = 'text' THEN NULL
        WHEN form = 'integer' AND NOT regexp_full_match(cell, '[+-]?\d+') THEN 'bad_value'
        WHEN NOT regexp_full_match(
            cell, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)'
        ) THEN 'bad_value'
        WHEN form <> 'decimal'
            AND trunc(try_cast(cell AS DOUBLE)) NOT BETWEEN -2147483648 AND 2147483647
            THEN 'bad_value'
    END AS reason
FROM found
