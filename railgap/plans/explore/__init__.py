"""Explore the ranking with alternative weights, zone filters, distance thresholds and chart views."""
