"""A motor-racing results warehouse on Spark: extract, stage, normalize, model and report."""

__version__ = "0.1.0"
