"""Model training, evaluation and monitoring."""
