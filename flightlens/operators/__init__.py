"""Reusable relational transformations that take and return DataFrames."""
