"""Validation, cleaning and profiling of transactions and scoring requests."""
