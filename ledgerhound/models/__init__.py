"""Feature preparation, classifiers for imbalanced data, and model bundles."""
