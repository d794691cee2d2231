"""Structured Streaming jobs that incrementally update output tables as new data arrives."""
