"""Multi-asset forum sentiment, prices, anomaly flags and backtests on PySpark."""

__version__ = "0.1.0"
