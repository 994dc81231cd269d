"""Structured Streaming jobs that process listing files from the landing folder."""
