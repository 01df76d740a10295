"""Structured Streaming jobs over a directory of profile log files."""
