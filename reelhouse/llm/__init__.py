"""Preparing text for language-model training: scoring, filtering, deduplicating, mixing and encoding documents."""
