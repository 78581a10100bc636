"""Readers, writers and schema definitions."""
