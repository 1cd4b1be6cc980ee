"""Relational and movie-specific DataFrame operators the reports are built from."""
