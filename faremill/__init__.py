"""Ingest, classify, maintain and analyse taxi trip records on Apache Spark."""

__version__ = "0.1.0"
