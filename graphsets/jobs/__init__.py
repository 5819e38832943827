"""Batch jobs that write their results to text folders and tables."""
