"""Data quality checks on the feeds and on the warehouse."""
