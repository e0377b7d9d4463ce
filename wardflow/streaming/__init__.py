"""Structured Streaming jobs: change capture and request intake."""
