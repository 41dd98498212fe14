"""Data quality checks for deliveries, and validation of the chosen natural keys."""
