"""Alerts for temperature jumps, continuous rises, freezing readings and sensor faults."""
