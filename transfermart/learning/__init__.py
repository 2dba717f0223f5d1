"""Transfer behaviour models: classification, segmentation, forecasting and anomaly detection."""
