"""Structured Streaming jobs. All jobs resume from a checkpoint and never drop late data."""
