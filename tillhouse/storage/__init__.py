"""Storage layer: Parquet tables with atomic commits, so failed jobs never expose partial writes."""
