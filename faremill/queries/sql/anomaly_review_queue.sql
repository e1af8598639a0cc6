WITH labelled AS (
    SELECT DISTINCT
        kafka_timestamp::DATE AS arrival_date,
        unnest(labels) AS anomaly_type,
        msg_offset,
        total_amount,
        nullif(zone_name, '') AS pu_zone
    FROM $labelled_anomalies LEFT JOIN zone_lookup ON location_id = pu_location_id
)
SELECT
    arrival_date,
    anomaly_type,
    row_number() OVER (
        PARTITION BY arrival_date, anomaly_type ORDER BY abs(total_amount) DESC, msg_offset
    )::INT AS queue_rank,
    msg_offset,
    total_amount,
    pu_zone
FROM labelled
QUALIFY queue_rank <= 10
