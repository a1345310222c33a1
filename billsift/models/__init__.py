"""Invoice models: prediction, segmentation, anomaly detection and vendor entity resolution."""
