"""Daily market data ingestion and signal research on Apache Spark."""

__version__ = "0.2.0"
