"""Structured Streaming jobs over the capture log as it lands."""
