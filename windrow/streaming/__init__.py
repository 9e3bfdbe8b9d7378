"""Structured Streaming jobs and utilities for replaying stored records as a stream."""
