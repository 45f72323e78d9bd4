"""Cleaning, mart, quality, report and run-log operators as DataFrame transformations."""
