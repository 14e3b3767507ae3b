"""Readers and writers for input tables, CSV files, the paginated API and versioned tables."""
