"""Data quality checks, quarantine and reconciliation."""
