"""Ratings and machine learning models. All are deterministic for a given input."""
