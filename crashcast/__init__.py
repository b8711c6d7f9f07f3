"""Load, report on and forecast traffic collisions with Apache Spark."""

__version__ = "0.1.0"
