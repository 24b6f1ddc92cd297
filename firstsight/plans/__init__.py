"""Batch jobs: each combines operators and publishes its results as one version of a store."""
