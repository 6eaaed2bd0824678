"""Corpus operations for language-model training data: filtering, dedup, redaction, scoring, packing."""
