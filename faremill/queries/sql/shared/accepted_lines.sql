-- The accepted lines with their 18 typed fields.
SELECT
    file_name,
    line_no,
    cells[1]::INT AS vendor_id,
    cells[2] AS pickup_datetime,
    cells[3] AS dropoff_datetime,
    trunc(cells[4]::DOUBLE)::INT AS passenger_count,
    cells[5]::DOUBLE AS trip_distance,
    trunc(cells[6]::DOUBLE)::INT AS rate_code_id,
    cells[7] AS store_and_fwd_flag,
    cells[8]::INT AS pu_location_id,
    cells[9]::INT AS do_location_id,
    cells[10]::INT AS payment_type,
    cells[11]::DOUBLE AS fare_amount,
    cells[12]::DOUBLE AS extra,
    cells[13]::DOUBLE AS mta_tax,
    cells[14]::DOUBLE AS tip_amount,
    cells[15]::DOUBLE AS tolls_amount,
    cells[16]::DOUBLE AS improvement_surcharge,
    cells[17]::DOUBLE AS total_amount,
    cells[18]::DOUBLE AS congestion_surcharge
FROM (
    SELECT file_name, line_no, list(cell ORDER BY field_no) AS cells
    FROM $line_cells
    GROUP BY file_name, line_no
    HAVING count(reason) = 0
)
