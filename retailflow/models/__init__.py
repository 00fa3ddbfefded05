"""Forecasting, scoring and segmentation models built on orders and app activity."""
