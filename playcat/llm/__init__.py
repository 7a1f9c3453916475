"""Preparation of text for language-model training: dedup, language, tokens, packing, search and url rules."""
