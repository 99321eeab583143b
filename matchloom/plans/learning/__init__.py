"""Queries that fit rating, clustering and prediction models."""
