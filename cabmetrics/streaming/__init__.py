"""Structured Streaming jobs over a folder where monthly trip files land."""
