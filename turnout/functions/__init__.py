"""Column expressions for dates, calendar features, delimited text and classification metrics."""
