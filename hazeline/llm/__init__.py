"""Preparing text for language-model training: filters, joins, packing, search and mixing."""
