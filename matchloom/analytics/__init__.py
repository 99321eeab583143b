"""Reports on champions, matches and players, built on paired matches and player events."""
