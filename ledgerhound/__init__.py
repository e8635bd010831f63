"""Fraud analytics for payment tables on Spark: reports, features, models, evaluation, scoring."""

__version__ = "0.1.0"
