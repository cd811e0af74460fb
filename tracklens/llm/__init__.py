"""Preparing text corpora for language-model training: quality, duplicates, leaks, secrets and sampling."""
