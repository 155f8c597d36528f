"""Readers, writers and table storage utilities."""
