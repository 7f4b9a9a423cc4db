"""Readers of the raw input tables and parsers of their text lines."""
