"""Preparing text corpora for language-model training: cleaning, filtering, de-duplication and packing."""
