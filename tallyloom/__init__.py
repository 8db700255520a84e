"""Batch and streaming analytics on PySpark for ratings, advertising, graphs, weather, purchases and text."""

__version__ = "0.1.0"
