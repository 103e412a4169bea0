"""Readers and writers: source tables, file exports, databases, the bronze store and stored tables."""
