"""Queries that validate envelopes and pair the two halves (result and timeline) of each match."""
