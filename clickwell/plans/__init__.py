"""Batch jobs and reports.  Each function maps DataFrames to a DataFrame and
leaves reading and writing to the caller."""
