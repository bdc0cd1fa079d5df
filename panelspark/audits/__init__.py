"""Audit jobs for data quality, grain, joins, panel balance and leakage."""
