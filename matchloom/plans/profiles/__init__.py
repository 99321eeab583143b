"""Queries that aggregate matches by user, club and period."""
