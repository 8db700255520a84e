"""Operators that turn raw documents into training data: filtering, deduplication, search, tokenising and packing.

The rest of the library does not depend on this subpackage.
"""
