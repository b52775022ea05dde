"""Analyst investigations of alerted transactions and their accounts."""
