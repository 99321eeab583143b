"""Queries on individual matches."""
