"""General-purpose DataFrame operators that stay distributed even with heavily skewed keys."""
