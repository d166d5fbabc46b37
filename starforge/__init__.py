"""Build, validate, refresh and analyse star-schema warehouses of club matches on Spark."""

__version__ = "0.1.0"
