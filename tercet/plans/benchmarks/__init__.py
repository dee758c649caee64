"""Comparisons of the document collection with the position table: contents, sizes and query times."""
