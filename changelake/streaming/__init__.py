"""Structured Streaming jobs: landing broker changes as bronze files,
loading new files into raw tables exactly once, refreshing marts, and
keeping keyed state tables current per micro-batch."""
