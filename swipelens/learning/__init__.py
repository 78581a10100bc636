"""Training data preparation, model training, tuning and anomaly detection."""
