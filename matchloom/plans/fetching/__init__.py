"""Queries on the work queues and the fetch log."""
