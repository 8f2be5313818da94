"""Readers and writers for input tables, staged files, catalog tables and published results."""
