"""Structured Streaming jobs that keep sales, status counts and order tables current as data arrives."""
