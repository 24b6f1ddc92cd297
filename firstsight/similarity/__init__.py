"""Cosine similarity joins, search and clustering with bounded task sizes."""
