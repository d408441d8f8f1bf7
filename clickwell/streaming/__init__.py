"""Structured Streaming jobs: incremental ingestion, the clean event stream,
windowed aggregates, the property upsert and the refresh jobs."""
