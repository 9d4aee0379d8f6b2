"""Models for fraud scoring, anomaly detection, cardholder segmentation and volume forecasting."""
