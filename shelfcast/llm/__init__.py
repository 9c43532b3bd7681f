"""Preparing a text corpus for language-model training: filters, duplicates, mixing, sharding."""
