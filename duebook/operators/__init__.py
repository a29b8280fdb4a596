"""General-purpose DataFrame operators that stay parallel under heavy key skew."""
