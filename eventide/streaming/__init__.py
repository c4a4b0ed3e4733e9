"""Structured Streaming versions of the jobs, with saved progress and restart."""
