"""General-purpose DataFrame operators that Spark lacks. All stay parallel under key skew."""
