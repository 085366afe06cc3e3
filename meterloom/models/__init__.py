"""Usage models: trends, forecasting, hourly profile clustering and anomaly detection."""
