"""Inputs and storage: the feeds, landed JSON, side inputs and warehouse tables."""
