"""Jobs that fit models: anomaly detection, model-driven backtests and forecasts."""
