"""Batch jobs that chain sources, operators and sinks. All jobs are safe to interrupt and rerun."""
