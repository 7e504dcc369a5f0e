"""Incremental loads with Structured Streaming: progress survives restarts."""
