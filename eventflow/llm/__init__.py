"""Preparing text corpora for language-model training: filtering, deduplication, labelling, mixing and packing."""
