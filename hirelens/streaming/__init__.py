"""Structured Streaming jobs that keep extracted data, cleaned data and reports up to date."""
