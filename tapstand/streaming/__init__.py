"""Structured Streaming jobs that process each input file once, as it arrives."""
