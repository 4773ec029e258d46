"""Structured Streaming jobs: result streams in early or final mode, stream
decode and stream ingest, with exactly-once changelog sinks."""

from blotter.streaming import jobs, queries, sinks

__all__ = ["jobs", "queries", "sinks"]
