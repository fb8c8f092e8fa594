"""Structured Streaming versions of the monthly and payment feeds."""
