"""Batch jobs that modify stored state: loading incoming files, refreshing and publishing marts."""
