"""Data sources and sinks: logs, tables, topics and scratch storage."""
