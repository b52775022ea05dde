"""Maintenance and reconciliation of the archive and alerts tables."""
