"""Structured Streaming jobs over the update log and landed crawl files."""
