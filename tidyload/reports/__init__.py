"""Business reports built from the clean sales data."""
