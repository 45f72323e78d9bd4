"""Composed plans and layer jobs over data folders and lake tables."""
