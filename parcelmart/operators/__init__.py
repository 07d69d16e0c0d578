"""Reusable DataFrame operators: dense keys, rank-rule percentiles, table contracts, sketches."""
