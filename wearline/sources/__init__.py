"""Readers and writers for fleet tables, input files, databases and mutable tables."""
