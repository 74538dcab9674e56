"""Composable DataFrame transformations that take DataFrames as input rather than reading from paths."""
