"""Queries that encode, decode, load and export messages and files."""
