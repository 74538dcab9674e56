"""Readers for the catalog, identifier lists and other input tables."""
