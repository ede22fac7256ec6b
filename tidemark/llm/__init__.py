"""Preparing text for language-model training: extraction, filters, deduplication, tokens, packing."""
