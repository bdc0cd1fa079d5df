"""Literacy panel analytics on PySpark: layered ingestion, audits, statistics and risk models."""
