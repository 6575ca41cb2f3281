"""Reusable DataFrame operators: joins, ranking, aggregates, loads, quality checks."""
