"""Evaluation metrics, curves and thresholds for labelled model scores."""
