"""Jobs for preparing language-model training text.

Each module holds one job as a function of DataFrames; ``jobs`` binds them to
a folder of tables.  Nothing outside this package imports it.
"""
