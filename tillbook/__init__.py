"""Tillbook: ingest a retail chain's sales files with Spark and build data marts and reports."""

__version__ = "0.1.0"
