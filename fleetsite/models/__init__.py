"""Models trained on historical reports for prediction, forecasting, clustering and anomaly detection."""
