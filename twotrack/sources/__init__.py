"""Data sources and sinks: audio folders, single files, downloads and tables."""
