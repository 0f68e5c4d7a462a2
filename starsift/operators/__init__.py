"""Transformations that take and return DataFrames, independent of input and output paths."""
