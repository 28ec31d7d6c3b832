"""Structured Streaming jobs over the live payment feed and scoring output."""
