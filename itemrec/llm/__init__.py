"""Preparation of training text for language models: extraction, filtering,
scoring, near-duplicate removal, tokenisation, packing and search."""
