"""Readers, writers, table schemas and updatable tables."""
