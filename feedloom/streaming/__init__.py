"""Streaming jobs over downloaded feed archives."""
