SELECT * FROM $flagged_trips WHERE is_anomaly
