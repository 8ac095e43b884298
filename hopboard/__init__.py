"""Batch and streaming windowed page leaderboards over view and profile logs."""

__version__ = "0.1.0"
