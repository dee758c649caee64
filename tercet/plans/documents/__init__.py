"""Satellite position ingestion, from a polled JSON API through a document collection to a typed table."""
