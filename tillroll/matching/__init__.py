"""Fuzzy matching of duplicate texts for analyst review, and application of the resulting merge decisions."""
