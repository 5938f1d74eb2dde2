"""Word counts, corpus comparison and co-occurrence recommendations on Apache Spark."""

__version__ = "0.1.0"
