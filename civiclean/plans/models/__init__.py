"""Model-based imputation and anomaly detection jobs."""
