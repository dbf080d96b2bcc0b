"""Approximate aggregations and machine learning models built on the star schema."""
