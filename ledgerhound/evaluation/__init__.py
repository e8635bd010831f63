"""Evaluation of fraud scores against labels: curves, ranking metrics, thresholds, predictions."""
