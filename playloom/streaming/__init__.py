"""Structured Streaming jobs: the daytime report kept current, and the stream load of responses."""
