"""Readers and writers: raw input tables, incremental sources, table sinks
and the layout of the tables and checkpoints a deployment keeps."""
