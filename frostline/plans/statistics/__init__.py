"""Statistics and models for threshold tuning and early warnings."""
