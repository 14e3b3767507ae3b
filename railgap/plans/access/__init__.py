"""Core pipeline that builds the ranked list of underserved stops from five raw tables."""
