"""Readers and writers for input tables, the staging folder, daily exports and warehouse tables."""
