"""Restartable Structured Streaming jobs, state management, and replay of stored feeds."""
