"""Structured Streaming jobs: continuous sync, windowed counts, percolation alerts."""
