"""Structured Streaming jobs over the order-status change feed."""
