"""Data loads, reports and checks that operate on caller-supplied DataFrames and tables."""
