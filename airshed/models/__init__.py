"""Models trained on sensor readings: forecasting, imputation, clustering and fault scoring."""
