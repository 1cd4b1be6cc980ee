"""Readers of the movie, client, text and request inputs, and result sinks."""
