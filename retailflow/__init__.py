"""Spark pipelines for an online shop: log cleaning, change data capture, order facts and activity reports."""

__version__ = "0.1.0"
