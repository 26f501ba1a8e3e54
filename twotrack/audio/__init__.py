"""Helpers for processing one recording within a task: WAV I/O, resampling, silence detection and codecs."""
