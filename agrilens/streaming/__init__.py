"""Structured Streaming jobs: landed files into the panel, requests into answers."""
