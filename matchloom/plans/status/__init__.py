"""Download status queries."""
