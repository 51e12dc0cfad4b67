"""Ingest raw lines, topic records and typed readings, and export readings as text lines."""
