"""Readers, writers and the live fetcher."""
