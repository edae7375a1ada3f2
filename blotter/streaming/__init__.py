"""Structured Streaming jobs. They never drop late data and can resume after a restart."""
