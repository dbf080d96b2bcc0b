"""Reconciliation and data quality checks. Each returns a DataFrame of results."""
