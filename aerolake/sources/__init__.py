"""Readers of the landed tables and raw files, and the layer writers."""
