"""Rounding and difference calculations used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_integer(value: Column) -> Column:
    """Round to the nearest integer, with ties away from zero, and normalize negative zero."""
    return F.round(value) + 0.0


def count_delta(actual: Column, yhat: Column) -> Column:
    """Return actual minus forecast collisions, rounded after subtracting: 10 against 3.5 gives 7."""
    return round_to_integer(actual - yhat)


def residual(actual: Column, yhat: Column) -> Column:
    """Return fitted minus observed, the opposite sign convention to `count_delta`."""
    return yhat - actual
