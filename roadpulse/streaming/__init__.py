"""Structured Streaming jobs that incrementally update tables as files, readings and requests arrive."""
