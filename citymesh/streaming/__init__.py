"""Structured Streaming jobs over landed trip and weather files."""
