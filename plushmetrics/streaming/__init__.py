"""Continuous jobs over arriving files, built on Spark Structured Streaming."""
