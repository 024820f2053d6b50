"""Reusable DataFrame transformations: skew-resistant joins, range sweeps and graph algorithms."""
