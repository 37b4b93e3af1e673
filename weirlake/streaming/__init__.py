"""Utilities to start and supervise streaming queries and incrementally maintain their results."""
