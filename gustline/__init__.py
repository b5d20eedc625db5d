"""Ingestion and analytics of wind-farm telemetry on Apache Spark."""

__version__ = "0.1.0"
