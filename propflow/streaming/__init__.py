"""Structured Streaming jobs over the landing folder, the listing topic and the fetch queue."""
