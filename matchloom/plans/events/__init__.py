"""Queries on the player event log."""
