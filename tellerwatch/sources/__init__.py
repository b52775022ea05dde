"""Data sources: warehouse tables, the message topic and the training CSV files."""
