"""Structured Streaming jobs: landing sensor rows and payloads, refreshing the report."""
