"""Subway coverage analysis: station catchments, line coverage and underserved populations."""
