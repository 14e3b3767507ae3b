"""Ingest data from the paginated API and CSV exports into raw landing tables."""
