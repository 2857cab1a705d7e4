"""Executor-side helpers that process the raw bytes of a single recording."""
