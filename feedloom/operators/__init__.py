"""Operators: DataFrame-to-DataFrame steps over typed or raw feed tables."""
