SELECT 'Unknown' AS borough, anomaly_type, count(*) AS count
FROM (SELECT unnest(labels) AS anomaly_type FROM $labelled_anomalies)
GROUP BY anomaly_type
