"""Load, validate and analyse daily weather data for capital cities with Apache Spark."""

__version__ = "0.1.0"
