"""Batch jobs that build the formatted zone, the dashboard and the income model from raw files."""
