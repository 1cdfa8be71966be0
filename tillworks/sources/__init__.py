"""Readers and writers for files, stored tables and shared scratch space."""
