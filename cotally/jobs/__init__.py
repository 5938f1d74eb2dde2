"""Batch jobs that publish files or incrementally update stored tables."""
