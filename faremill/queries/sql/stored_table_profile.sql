WITH profiles AS (
    SELECT 'stored_trips' AS table_name, column_name, unnest(profile)
    FROM (
        UNPIVOT (
            SELECT {
                row_count: count(*),
                null_count: count(*) - count(COLUMNS(*)),
                is_number: typeof(min(COLUMNS(*))) NOT IN ('VARCHAR', 'TIMESTAMP'),
                lowest: min(nullif(try_cast(COLUMNS(*) AS DOUBLE), 'NaN')),
                highest: max(nullif(try_cast(COLUMNS(*) AS DOUBLE), 'NaN'))
            } AS "\0"
            FROM stored_trips
        ) ON COLUMNS(*) INTO NAME column_name VALUE profile
    )
    UNION ALL
    SELECT 'stored_anomalies' AS table_name, column_name, unnest(profile)
    FROM (
        UNPIVOT (
            SELECT {
                row_count: count(*),
                null_count: count(*) - count(COLUMNS(*)),
                is_number: typeof(min(COLUMNS(*))) NOT IN ('VARCHAR', 'TIMESTAMP'),
                lowest: min(nullif(try_cast(COLUMNS(*) AS DOUBLE), 'NaN')),
                highest: max(nullif(try_cast(COLUMNS(*) AS DOUBLE), 'NaN'))
            } AS "\0"
            FROM stored_anomalies
        ) ON COLUMNS(*) INTO NAME column_name VALUE profile
    )
)
SELECT
    table_name,
    column_name,
    row_count,
    null_count,
    CASE WHEN is_number THEN lowest END AS min_value,
    CASE WHEN is_number THEN highest END AS max_value
FROM profiles
