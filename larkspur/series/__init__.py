"""Analysis, forecasting and cross-validation of many time series at once."""
