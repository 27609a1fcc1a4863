"""Preparing text for language-model training: de-duplication, filtering, mixing and packing."""
