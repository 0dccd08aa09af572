"""Column-level data profiling: counts, ranges, frequent values, formats, drift and key overlap."""
