"""Streaming jobs that incrementally update stored results as payments and scores arrive."""
