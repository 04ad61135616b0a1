"""Structured Streaming jobs over the growing user-rating log."""
