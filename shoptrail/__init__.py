"""Clickstream analytics for a web shop: a live dashboard and related reports."""

__version__ = "0.1.0"
