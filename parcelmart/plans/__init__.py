"""Warehouse models, checks, reports and their plain-SQL reference statements."""
