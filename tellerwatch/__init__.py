"""Fraud scoring for payment streams on Apache Spark."""

__version__ = "0.1.0"
