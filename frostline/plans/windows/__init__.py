"""Minimum temperatures over time, session and count windows, including late data handling."""
