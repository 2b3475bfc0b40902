"""Readers for the input tables and scans of the captured payloads."""
