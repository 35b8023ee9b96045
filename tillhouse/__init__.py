"""Tillhouse: a retail data warehouse on Spark, from raw sales to marts, metrics and history."""

__version__ = "0.1.0"
