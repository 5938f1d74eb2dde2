"""Scalability tests that check shuffle volume and per-task data size alongside results."""
