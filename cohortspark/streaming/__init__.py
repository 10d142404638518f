"""Incremental processing of new record drops with Structured Streaming."""
