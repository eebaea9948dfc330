"""Spark jobs that turn landed stock quotes into clean bars, features and return forecasts."""

__version__ = "0.1.0"
