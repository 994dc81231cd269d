"""Incremental table updates for new batches, late-arriving rows and revisions. All jobs are idempotent."""
