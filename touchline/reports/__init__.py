"""Analytical reports built on the feeds and dimensions."""
