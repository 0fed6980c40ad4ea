"""Reusable DataFrame operators. Transforms take and return DataFrames and run no action."""
