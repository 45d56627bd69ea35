"""Declared raw schemas, readers and writers."""
