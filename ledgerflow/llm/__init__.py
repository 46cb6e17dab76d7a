"""Preparing text for language-model training: cleaning, deduplication, scoring, formatting and encoding."""
