"""Preparing text for language-model training: scoring, filtering, de-duplication and packing of whole corpora."""
