"""Batch scoring of the feed with saved models, and scoring audits."""
