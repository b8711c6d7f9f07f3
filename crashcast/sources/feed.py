"""Parse feed pages into typed records.

A fetch is the set of pages with the same feed, slice_date and fetched_at. It is successful if every
page has status 200 and a complete JSON array. A day's slice is its latest successful fetch. A failed
fetch therefore yields no slice, which is different from an empty slice.

Response bodies are parsed map-side. Only a success flag per fetch is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crashcast.functions.dates import is_on_days
from crashcast.functions.json_text import (
    is_json_array,
    json_elements,
    parse_json_elements_with_fields,
)
from crashcast.functions.wire import is_cast_failure, cast_feed_value
from crashcast.operators.joins import lookup
from crashcast.operators.latest import LOADED_AT
from crashcast.operators.partitioning import (
    repartition_small_scan,
    with_column_evaluated_once,
)
from crashcast.session import materialize

DAY_KEYS = ["feed", "slice_date"]
FETCH_KEYS = [*DAY_KEYS, "fetched_at"]
REJECT_COLUMNS = ["response_id", "position", *DAY_KEYS, "bad_columns", "record"]
NOT_AN_OBJECT = "*"
HTTP_OK = 200

# A response body can be many megabytes, so keep row groups small enough for any task to read.
PAGE_WRITE_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}

# Returns one feed's pages for the given days. Re-evaluating the DataFrame must yield the same pages.
PageSource = Callable[[str, Sequence[date]], DataFrame]


def recorded_page_source(responses: DataFrame) -> PageSource:
    """Return a page source backed by a table of recorded responses."""

    def fetch(feed: str, days: Sequence[date]) -> DataFrame:
        return repartition_small_scan(
            responses.filter((F.col("feed") == feed) & is_on_days("slice_date", days))
        )

    return fetch


def materialize_pages(pages: DataFrame) -> DataFrame:
    """Materialize pages using small Parquet row groups."""
    return materialize(pages, PAGE_WRITE_OPTIONS)


def fetches(pages: DataFrame) -> DataFrame:
    """Return one row per fetch with a success flag."""
    is_valid_page = (F.col("status_code") == HTTP_OK) & is_json_array(F.col("body"))
    page_statuses = pages.select(
        *FETCH_KEYS, is_valid_page.eqNullSafe(True).alias("good")
    )
    return page_statuses.groupBy(*FETCH_KEYS).agg(F.bool_and("good").alias("good"))


def fetched_days(pages: DataFrame) -> DataFrame:
    """Return total and failed fetch counts and the latest successful fetch time, if any, per feed and day."""
    return (
        fetches(pages)
        .groupBy(*DAY_KEYS)
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(~F.col("good")).alias("failed_fetches"),
            F.max(F.when(F.col("good"), F.col("fetched_at"))).alias("fetched_at"),
        )
    )


def slice_pages(pages: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Return the pages of each day's slice. `days` may be a precomputed or filtered `fetched_days` result."""
    days = fetched_days(pages) if days is None else days
    # Safe to broadcast: one row per feed and calendar day, regardless of the number of pages and fetches.
    return pages.join(F.broadcast(days.select(*FETCH_KEYS)), FETCH_KEYS, "left_semi")


def successful_fetch_pages(pages: DataFrame) -> DataFrame:
    """Return the pages of all successful fetches, including superseded ones."""
    return lookup(
        pages,
        materialize(fetches(pages).filter(~F.col("good"))),
        FETCH_KEYS,
        "left_anti",
    )


def records(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per array element, with its 1-based position and JSON text."""
    return _explode_with_position(pages, json_elements(F.col("body")), "record")


def wire_fields(schema: StructType) -> list[StructField]:
    """Return the target schema fields that are populated from the feed."""
    return [field for field in schema if field.name != LOADED_AT]


def conform(pages: DataFrame, schema: StructType, with_text: bool = True) -> DataFrame:
    """Parse valid pages into records with a typed `row` struct and `bad_columns` (null for valid records).

    Records follow the target schema: unknown keys are dropped and missing keys become null. Callers that do
    not store rejects can disable `with_text`, which omits the `record` column and saves one parse per page.
    """
    fields = wire_fields(schema)
    values = _parse_field_values(fields)
    row = F.struct(
        *[values.get(name, F.col("fetched_at")).alias(name) for name in schema.names]
    )
    typed_df = with_column_evaluated_once(
        _records_with_texts(pages, fields, with_text), "row", row
    )
    return _with_bad_columns(typed_df, _invalid_column_names(fields, F.col("row")))


def check(
    pages: DataFrame, schemas: Mapping[str, StructType], with_text: bool = True
) -> DataFrame:
    """Validate each feed's records against its target schema, like `conform` but without the typed values."""
    fields_by_feed = {
        feed: _fields_to_validate(wire_fields(schema))
        for feed, schema in schemas.items()
    }
    bad_column_exprs = [
        F.when(
            F.col("feed") == feed,
            _invalid_column_names(fields, _parse_field_values(fields)),
        )
        for feed, fields in fields_by_feed.items()
    ]
    all_fields = [field for fields in fields_by_feed.values() for field in fields]
    raw_df = _records_with_texts(
        pages.filter(F.col("feed").isin(*schemas)), all_fields, with_text
    )
    return _with_bad_columns(raw_df, F.coalesce(*bad_column_exprs))


def reject_unless(
    conformed: DataFrame, condition: Column, column_name: str
) -> DataFrame:
    """Reject otherwise valid records where `condition` is false or null, reporting `column_name` as invalid."""
    bad_column = F.when(~condition.eqNullSafe(True), column_name)
    return conformed.withColumn("bad_columns", F.coalesce("bad_columns", bad_column))


def reject_date_mismatches(conformed: DataFrame) -> DataFrame:
    """Reject records whose crash_date does not match their slice_date."""
    return reject_unless(
        conformed, F.col("row.crash_date") == F.col("slice_date"), "crash_date"
    )


def staged(conformed: DataFrame) -> DataFrame:
    """Materialize records so valid rows, rejects and the report share one parse. Only rejects keep their JSON."""
    return materialize(
        conformed.withColumn(
            "record", F.when(F.col("bad_columns").isNotNull(), F.col("record"))
        )
    )


def accepted(conformed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid records in the target schema, plus any extra columns."""
    return conformed.filter(F.col("bad_columns").isNull()).select(
        "row.*", *extra_columns
    )


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rejected records with their source metadata and invalid column names."""
    return validated_df.filter(F.col("bad_columns").isNotNull()).select(*REJECT_COLUMNS)


def _explode_with_position(pages: DataFrame, elements: Column, name: str) -> DataFrame:
    exploded = pages.select(
        "response_id", *FETCH_KEYS, F.posexplode(elements).alias("position", name)
    )
    return exploded.withColumn("position", F.col("position") + 1)


def _records_with_texts(
    pages: DataFrame, fields: Sequence[StructField], with_text: bool
) -> DataFrame:
    field_names = list(dict.fromkeys(field.name for field in fields))
    exploded = _explode_with_position(
        pages,
        parse_json_elements_with_fields(F.col("body"), field_names, with_text),
        "pair",
    )
    record_column = {"record": F.col("pair.element")} if with_text else {}
    return exploded.withColumns({**record_column, "texts": F.col("pair.members")}).drop(
        "pair"
    )


def _parse_field_values(fields: Sequence[StructField]) -> dict[str, Column]:
    return {
        field.name: cast_feed_value(F.col("texts")[field.name], field.dataType)
        for field in fields
    }


def _fields_to_validate(fields: Sequence[StructField]) -> list[StructField]:
    """Return the non-string fields sorted by name. String fields accept any value."""
    return sorted(
        (field for field in fields if not isinstance(field.dataType, StringType)),
        key=lambda f: f.name,
    )


def _invalid_column_names(
    fields: Sequence[StructField], values: Column | Mapping[str, Column]
) -> Column:
    raw_values = F.col("texts")
    invalid_names = [
        F.when(is_cast_failure(raw_values[f.name], values[f.name], f.dataType), f.name)
        for f in _fields_to_validate(fields)
    ]
    return F.concat_ws(",", *invalid_names)


def _with_bad_columns(texts: DataFrame, invalid_names: Column) -> DataFrame:
    flagged_df = with_column_evaluated_once(
        texts,
        "blamed",
        F.when(F.col("texts").isNotNull(), invalid_names).otherwise(NOT_AN_OBJECT),
    )
    return flagged_df.withColumn("bad_columns", F.nullif("blamed", F.lit(""))).drop(
        "texts", "blamed"
    )
