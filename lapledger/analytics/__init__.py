"""Descriptive analytics for results, driver prices and race weekends."""
