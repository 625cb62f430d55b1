"""Cleaning rules and load jobs for the retail feeds."""
