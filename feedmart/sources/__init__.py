"""Scans and sinks: store tables, feed landings and the configured source list."""
