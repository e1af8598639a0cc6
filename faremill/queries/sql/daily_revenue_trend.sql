WITH daily AS (
    SELECT
        coalesce(nullif(pu_borough, ''), 'Unknown') AS borough,
        pickup_ts::DATE AS pickup_date,
        count(*) AS trip_count,
        sum(total_amount::DOUBLE) AS revenue
    FROM stored_trips
    WHERE pickup_ts IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    today.*,
    sum(past.revenue) FILTER (past.pickup_date > today.pickup_date - 7) / 7 AS avg_revenue_7d,
    today.revenue / nullif(sum(past.revenue) FILTER (past.pickup_date = today.pickup_date - 7), 0)
        AS week_ratio
FROM daily AS today
JOIN daily AS past
    ON past.borough = today.borough AND today.pickup_date - past.pickup_date BETWEEN 0 AND 7
GROUP BY 1, 2, 3, 4
