"""Structured Streaming reports over arriving log files, with checkpointed state."""
