"""Metrics, KPIs, the scorecard and other reports."""
