"""Structured Streaming jobs over the flight feed, delivered as a folder of files."""
