"""Batch jobs that read from paths and publish tables."""
