-- The anomalies that get labelled.
SELECT * FROM stored_anomalies
