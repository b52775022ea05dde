"""Data profiling and quality checks for the transaction feed."""
