"""Preparing text tables for language-model training: filters, deduplication, scoring, packing."""
