"""Rating, grouping and prediction models fitted to the match history."""
