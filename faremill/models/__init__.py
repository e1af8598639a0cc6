"""Duration, fare, demand and anomaly detection models trained on stored trips."""
