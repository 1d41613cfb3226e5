"""Structured Streaming jobs: continuous scoring of requests and a daily
accuracy table kept current as scores and outcomes arrive."""
