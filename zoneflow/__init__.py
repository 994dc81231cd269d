"""Reconciled housing tables, indicators and models on Apache Spark."""

__version__ = "0.2.0"
