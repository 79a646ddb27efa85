"""Batch DataFrame transformations for ratings and the catalogue."""
