"""Queries that plan downloads, from requests to fetch tasks."""
