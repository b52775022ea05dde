"""Window features and burst detection for the transaction feed."""
