"""Station load forecasting: features, baselines, models, backtests and the published forecast."""
