"""Market time series on Spark: ingest, features, forecasts and snapshot reports."""

__version__ = "0.1.0"
