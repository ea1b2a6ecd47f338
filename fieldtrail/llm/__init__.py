"""Preparing text for language-model training: token counts, mixing, filters, joins and searches."""
