"""Structured Streaming jobs: live crawl progress and an archive kept current
as captured pages arrive."""
