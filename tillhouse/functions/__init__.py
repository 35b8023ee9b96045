"""Spark SQL expression builders for monetary amounts, ratios and dates."""
