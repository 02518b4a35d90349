"""Readers and writers at the edges of the jobs: the topic, JSON-lines
landings, the Parquet warehouse, sink tables and report files."""
