"""Report tables updated incrementally with Structured Streaming."""
