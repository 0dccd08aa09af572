"""Incremental table updates that resume after an interruption without losing or duplicating data."""
