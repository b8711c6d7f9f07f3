"""Type casting for raw feed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    MapType,
    StructType,
)

from crashcast.functions.dates import parse_feed_date

# A plain cast would also accept padding, NaN, Infinity and Java suffixes such as 1d.
_INTEGER_PATTERN = r"\A-?\d+\z"
_DECIMAL_PATTERN = r"\A[-+]?(?:\d++\.?\d*|\.\d+)(?:[eE][-+]?\d+)?\z"


def cast_feed_value(text: Column, data_type: DataType) -> Column:
    """Cast a raw feed string to the target type; null if it is invalid for that type."""
    if isinstance(data_type, DateType):
        return parse_feed_date(text)
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, (StructType, ArrayType, MapType)):
        return F.try_parse_json(text).try_cast(data_type)
    return text.try_cast(data_type)


def is_cast_failure(text: Column, cast_value: Column, data_type: DataType) -> Column:
    """Check whether `cast_feed_value` failed on a non-null input. An empty date string counts as null."""
    is_present = (
        text.isNotNull() & (text != "")
        if isinstance(data_type, DateType)
        else text.isNotNull()
    )
    return is_present & cast_value.isNull()
