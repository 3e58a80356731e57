"""Fitted models: baselines, forecasts, segments and hidden states."""
