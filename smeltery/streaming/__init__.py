"""Structured Streaming flows that process available data, stop, and resume from a checkpoint."""
