WITH amounts AS (
    SELECT DISTINCT
        msg_offset,
        vendor_id,
        [
            coalesce(amount::DOUBLE, 0)
            FOR amount IN [
                total_amount, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                improvement_surcharge, congestion_surcharge
            ]
        ] AS money,
        [round(amount * 100)::BIGINT FOR amount IN money IF abs(amount) <= 1e9] AS cents
    FROM stored_trips
)
SELECT
    msg_offset,
    vendor_id,
    list_sum(cents[2:])::BIGINT AS charged_cents,
    cents[1] AS total_cents,
    total_cents - charged_cents AS difference_cents
FROM amounts
WHERE len(cents) = 8 AND abs(difference_cents) > 1
