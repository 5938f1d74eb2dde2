"""Distributed execution strategies: skew-resistant joins, ranking, tiling and materialization."""
