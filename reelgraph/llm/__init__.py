"""Operators that turn a crawl of texts and pages into training data for language models."""
