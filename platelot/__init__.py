"""Spark analytics for restaurant inspections and the buildings they take place in."""

__version__ = "0.1.0"
