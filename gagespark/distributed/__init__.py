"""General-purpose DataFrame operations that keep tasks balanced under key skew."""
