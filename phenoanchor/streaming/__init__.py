"""Streaming versions of the feed-driven steps."""
