"""Spark pipelines for daily prices and web sessions: ingestion, indicators, history and quality."""

__version__ = "0.1.0"
