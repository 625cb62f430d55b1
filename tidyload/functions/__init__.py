"""Reusable ``Column -> Column`` functions that use only built-in Spark expressions."""
