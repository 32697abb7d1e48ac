"""Preparing text corpora for language-model training: scanning, filtering, deduplicating, scoring and mixing."""
