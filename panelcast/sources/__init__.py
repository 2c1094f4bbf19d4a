"""Readers and writers for input tables, persisted pipeline stages and delivered files."""
