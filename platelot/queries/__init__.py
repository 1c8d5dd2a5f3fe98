"""Predefined queries. Each takes a SparkSession and a folder containing the six source tables.

The queries run the library against that folder. All writes go to a new scratch folder, so no
query modifies its input or depends on a previous run.
"""
