"""Batch scoring with saved and registered models."""
