"""Enrichment of customer reviews: translation, keywords, categories, sentiment and replies."""
