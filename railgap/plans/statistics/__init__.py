"""Descriptive statistics for access metrics: value distributions and spatial patterns."""
