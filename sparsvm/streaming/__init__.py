"""Structured Streaming jobs over the loss-event and vector-line streams."""
