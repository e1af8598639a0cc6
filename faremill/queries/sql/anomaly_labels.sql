SELECT DISTINCT msg_offset, unnest(labels) AS anomaly_type, len(labels)::INT AS label_count
FROM $labelled_anomalies
