"""Data sources and sinks: input tables, CSV ingestion, output tables and scratch storage."""
