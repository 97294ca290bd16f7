"""Batch jobs that modify stored data: capture, loading, repairs and incremental tables."""
