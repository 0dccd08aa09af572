"""Data quality checks that count and list issues without failing the run or dropping rows."""
