"""Data quality audits for a feed: raw data defects, the impact of cleaning and remaining issues."""
