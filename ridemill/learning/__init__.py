"""Machine learning on trips: prediction, demand forecasting, clustering and anomaly detection."""
