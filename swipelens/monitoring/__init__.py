"""Dashboards, alerts and maintenance for stored predictions."""
