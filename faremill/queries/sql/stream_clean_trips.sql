SELECT * EXCLUDE (is_anomaly) FROM $flagged_trips WHERE NOT is_anomaly
