"""Train, score and evaluate daily forecasting models for any number of time series."""
