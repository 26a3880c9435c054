"""Structured Streaming jobs: rating revisions and arriving credit files."""
