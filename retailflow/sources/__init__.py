"""Readers for the raw feeds, and parsers that turn their messages into typed records."""
