"""Transformations of DataFrames and stored tables."""
