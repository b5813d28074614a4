"""Batch jobs that read raw logs and write reports or tables."""
