"""Structured Streaming jobs: the article change feed and client feedback."""
