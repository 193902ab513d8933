"""General-purpose algorithms that scale the registry operators to large, skewed data."""
