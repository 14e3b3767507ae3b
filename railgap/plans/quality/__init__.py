"""Data quality checks for silent data loss and distortion in the analysis."""
