"""Data quality checks: staged value validation, key constraints and load reconciliation."""
