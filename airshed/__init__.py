"""Ingest, serve and analyse air-quality sensor data on Apache Spark."""

__version__ = "0.1.0"
