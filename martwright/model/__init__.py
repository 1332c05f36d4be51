"""Declarative warehouse model: staging columns, dimensions, facts and their keys."""
