"""Detect anomalous amounts in hospital billing data with Apache Spark."""

__version__ = "0.1.0"
