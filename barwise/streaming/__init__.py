"""Structured Streaming versions of the bar load and the indicator update."""
