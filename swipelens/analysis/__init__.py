"""Exploratory reports and significance tests over labelled transactions."""
