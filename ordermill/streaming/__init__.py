"""Structured Streaming jobs that read CSV files or feed deliveries from a drop folder."""
