"""Touchline: a football data warehouse on plain PySpark and Parquet.

Nested provider feeds are flattened (bronze), cleaned (silver) and merged into a star schema with
SCD Type 2 history (gold). ``touchline.jobs`` lists all available jobs.
"""

__version__ = "0.1.0"
