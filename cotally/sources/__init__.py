"""Readers and writers for text files, input tables and incrementally updated tables."""
