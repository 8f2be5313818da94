"""Bulk loads of staged trip, weather and review files."""
