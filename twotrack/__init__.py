"""Turn stereo call recordings into speaker-labelled conversation tables with PySpark."""

__version__ = "0.1.0"
