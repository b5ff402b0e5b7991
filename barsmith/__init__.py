"""barsmith: price bars, technical indicators and multi-step forecasts on Spark."""

__version__ = "0.3.0"
