"""Batch jobs that read from input paths and write their outputs to storage."""
