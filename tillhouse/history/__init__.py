"""Slowly changing dimensions (SCDs), maintained from a change feed or from full snapshots."""
