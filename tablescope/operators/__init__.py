"""Operators: ``operator(df, ...) -> DataFrame``, lazy and distributed."""
