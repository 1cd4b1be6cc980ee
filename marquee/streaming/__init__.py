"""Structured Streaming jobs over landing folders, restart-safe."""
