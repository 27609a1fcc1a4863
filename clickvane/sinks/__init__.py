"""Sinks: the rolling archive, single-file exports and per-row callbacks."""
