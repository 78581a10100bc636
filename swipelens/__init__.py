"""Card-fraud analytics on Spark: preparation, features, models, scoring and monitoring."""

__version__ = "0.1.0"
