"""Structured Streaming jobs for the daily feed and the landing folder."""
