"""Relational operators over DataFrames (batch; most also accept streams)."""
