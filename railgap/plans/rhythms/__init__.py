"""Demand and population by hour, month and route, the dimensions that the core analysis aggregates over."""
