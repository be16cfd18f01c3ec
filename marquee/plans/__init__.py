"""Whole jobs and the named catalog queries."""
