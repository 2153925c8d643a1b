"""Models trained on the request archive: classification, segmentation, forecasting and anomaly detection."""
