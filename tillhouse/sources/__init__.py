"""Readers for raw data: landing zone Parquet files, CSV feeds and relational databases."""
