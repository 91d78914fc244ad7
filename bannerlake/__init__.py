"""Load, validate and analyse banner-advertising exports with Spark."""

__version__ = "0.1.0"
