"""Output storage: tables with idempotent writes, and working directories on shared storage."""
