"""Transaction-level features and card and merchant history features."""
