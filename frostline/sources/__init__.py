"""Readers for tables, text files, sockets, topics and in-memory data, with explicit schemas."""
