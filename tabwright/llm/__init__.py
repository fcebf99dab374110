"""Corpus preparation for language-model training: cleaning, deduplication, tokenization, packing."""
