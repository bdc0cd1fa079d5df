"""Exceptions raised when a job's input fails validation."""


class SchemaError(ValueError):
    """Raised when a table is missing required columns or has conflicting column names."""


class DataQualityError(RuntimeError):
    """Raised when rows violate a data quality rule that downstream steps depend on."""


class LeakageError(ValueError):
    """Raised when model features include the target or data unavailable at prediction time."""
