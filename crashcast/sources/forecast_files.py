"""Read and write published forecasts as CSV files with headers, partitioned by cutoff."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.operators.days import day_list, distinct_days
from crashcast.session import literal_rows
from crashcast.sources import folders
from crashcast.sources.stored_table import overwrite_partitions
from crashcast.sources.tables import SCHEMAS

_VALUE_COLUMNS = ("ds", "yhat", "yhat_lower", "yhat_upper")
# Keys must round-trip exactly, including whitespace and quotes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class ForecastFiles:
    """Forecasts stored under `path/cutoff=YYYY-MM-DD`. `keys` are the non-null string columns identifying a series."""

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()

    def publish(self, forecasts: DataFrame, cutoffs: Collection[date] = ()) -> None:
        """Overwrite the partition of each cutoff in `forecasts`, leaving other partitions unchanged.

        Any of `cutoffs` that were published before but now have no rows are replaced with a header-only file.
        """
        stale_cutoffs = self._published(cutoffs)
        if stale_cutoffs:
            stale_cutoffs -= distinct_days(forecasts, "cutoff")
        output_df = forecasts.select(*self.keys, *_VALUE_COLUMNS, "cutoff").hint(
            "rebalance", "cutoff"
        )
        overwrite_partitions(output_df, "cutoff").csv(self.path, **_CSV_OPTIONS)
        if stale_cutoffs:
            header = F.lit(",".join([*self.keys, *_VALUE_COLUMNS]))
            headers_df = day_list(
                self.spark, sorted(stale_cutoffs), "cutoff"
            ).withColumn("header", header)
            overwrite_partitions(headers_df, "cutoff").text(self.path)

    def read(self, cutoffs: Collection[date] | None = None) -> DataFrame:
        """Read forecasts for the given cutoffs (all by default), taking the cutoff from the partition path."""
        schema = ", ".join(
            [
                *(f"{key} STRING" for key in self.keys),
                SCHEMAS["predictions"],
                "cutoff DATE",
            ]
        )
        paths = [f"{self.path}/cutoff={cutoff}" for cutoff in self._published(cutoffs)]
        if paths:
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            df = reader.csv(
                paths,
                multiLine=True,
                enforceSchema=False,
                mode="FAILFAST",
                **_CSV_OPTIONS,
            )
        else:
            df = literal_rows(self.spark, [], schema)
        return df.select(
            *[F.coalesce(key, F.lit("")).alias(key) for key in self.keys],
            "cutoff",
            *_VALUE_COLUMNS,
        )

    def _published(self, cutoffs: Collection[date] | None) -> set[date]:
        paths = folders.glob_paths(self.spark, self.path, "cutoff=*")
        published_cutoffs = {
            date.fromisoformat(path.rpartition("=")[2]) for path in paths
        }
        return (
            published_cutoffs if cutoffs is None else published_cutoffs & set(cutoffs)
        )
