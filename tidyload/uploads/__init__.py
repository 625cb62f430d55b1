"""Uploaded CSV files, stored as one row per upload and one row per line of text.

Files are never reassembled for reading, so many tasks can read a large upload in parallel.
"""
