"""General-purpose DataFrame operators that keep partitions balanced on large, skewed tables."""
