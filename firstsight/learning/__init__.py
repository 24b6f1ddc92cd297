"""Pluggable models for embeddings, rule learning and alert enrichment, with offline defaults."""
