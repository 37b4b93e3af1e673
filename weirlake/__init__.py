"""Change-data-capture lakehouse jobs for Spark: raw messages to bronze, silver and gold tables."""

__version__ = "0.1.0"
