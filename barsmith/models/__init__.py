"""Forecast models on MLlib: boosted trees per horizon, sequence model, attributions."""
