"""Batch loads, audits and reports."""
