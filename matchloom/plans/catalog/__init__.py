"""Queries on the match catalog."""
