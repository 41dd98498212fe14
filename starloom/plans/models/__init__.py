"""Machine learning, forecasting and fuzzy matching jobs."""
