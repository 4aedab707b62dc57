"""Warehouse pipelines: bronze, silver and gold tables and the runs that load them."""
