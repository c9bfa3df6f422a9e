"""Relational operators: DataFrame in, DataFrame out, for tables and streams alike."""
