"""Structured Streaming jobs that keep tables up to date as readings, events and files arrive."""
