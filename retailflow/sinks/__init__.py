"""Sinks for tables, topics and file exports."""
