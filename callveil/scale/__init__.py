"""Skew-resistant joins, running aggregates and graph grouping."""
