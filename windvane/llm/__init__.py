"""Preparing text for language-model training: filters, joins, search, packing and token files."""
