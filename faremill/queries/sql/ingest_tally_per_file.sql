WITH data_lines AS (
    SELECT file_name, line_no, count(reason) = 0 AS accepted FROM $line_cells GROUP BY 1, 2
)
SELECT
    file_name,
    count(*) AS line_count,
    count(*) - count(accepted) - 1 AS blank_count,
    count(*) FILTER (accepted) AS sent_count,
    count(*) FILTER (NOT accepted) AS skipped_count
FROM trip_file_lines LEFT JOIN data_lines USING (file_name, line_no)
GROUP BY file_name
