"""Readers and writers for source tables, CSV deliveries, the layered store and databases."""
