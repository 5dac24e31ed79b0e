"""Structured Streaming jobs over arriving sales rows and credit reports."""
