"""Analytics for electric-vehicle charging networks, built on Spark."""

__version__ = "0.1.0"
