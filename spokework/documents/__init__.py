"""Parsing and chunking of uploaded documents into Markdown pages and chunks."""
