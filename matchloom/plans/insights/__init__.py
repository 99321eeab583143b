"""Queries that compare champions and players."""
