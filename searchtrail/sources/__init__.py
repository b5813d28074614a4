"""Readers for raw log files and for the typed archive tables."""
