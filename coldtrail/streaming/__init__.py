"""Structured Streaming jobs: the low-latency device-state path, the archive path and
watermarked variants of deduplication, late data and breach windows."""
