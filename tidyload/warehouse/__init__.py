"""Warehouse tables for clean sales: curation, dimensional modelling, compaction and versioning."""
