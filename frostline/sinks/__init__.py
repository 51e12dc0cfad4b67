"""Sinks for file-based datasets, relational tables, topics and the console."""
