"""Spark pipelines that maintain counts, balances and tables from keyed record logs."""

__version__ = "0.1.0"
