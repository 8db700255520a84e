"""Reusable DataFrame transformations that mitigate data skew from hot keys."""
