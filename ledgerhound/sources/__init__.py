"""Data sources and sinks: typed tables, CSV files, output directories and synthetic payments."""
