"""Structured Streaming jobs that incrementally update tables and resume after a restart."""
