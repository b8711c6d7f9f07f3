"""Ingest a feed continuously: load each day once it is old enough, and reload it after a newer successful fetch."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from crashcast.functions.dates import is_on_days
from crashcast.operators.days import distinct_days, filter_up_to_cutoff
from crashcast.operators.partitioning import repartition_small_scan
from crashcast.schedule import DayLike, load_day
from crashcast.session import collect_as_literal, scratch_space, run_concurrently
from crashcast.sources import feed, folders
from crashcast.sources.tables import SCHEMAS
from crashcast.sources.warehouse import Warehouse
from crashcast.streaming.runner import start_stream

PERSON_TABLE = "person_slices"

# Commit a backlog in chunks of this many days to limit the work lost on interruption.
DAYS_PER_COMMIT = 100

_FETCHED_FLAG = "_FETCHED"


def start_person_slices(
    warehouse: Warehouse,
    pages: DataFrame,
    person: DataFrame,
    every: str | None = None,
    run_date: DayLike | None = None,
) -> StreamingQuery:
    """Sync PERSON_TABLE with the person feed's slices in recorded pages. `person` is used only for its schema."""
    return FeedIngest(warehouse, "person", PERSON_TABLE, person.schema, run_date).start(
        pages, every, recorded=True
    )


class FeedIngest:
    """Syncs `table` with one feed's slices, using the destination schema plus slice_date.

    All pages of a fetch must arrive in the same micro-batch. Pages for days that are too recent to load
    are buffered in a separate table. The cutoff is relative to `run_date`, which defaults to the current date.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        feed_name: str,
        table: str,
        schema: StructType,
        run_date: DayLike | None = None,
    ):
        self.warehouse = warehouse
        self.feed_name = feed_name
        self.name = table
        self.schema, self.run_date = schema, run_date
        self.target = warehouse.table(
            table, "slice_date", StructType(list(schema)).add("slice_date", "date")
        )
        self.rejects = warehouse.rejects(table)
        self.held = warehouse.table(
            f"{table}_held_pages", "slice_date", SCHEMAS["feed_responses"]
        )
        self.loaded = warehouse.table(
            f"{table}_slices", None, "slice_date DATE, fetched_at TIMESTAMP_NTZ"
        )

    def start(
        self, pages: DataFrame, every: str | None = None, recorded: bool = False
    ) -> StreamingQuery:
        """Ingest a stream of pages, loading each buffered day in the first micro-batch after it becomes eligible.

        Each micro-batch is read several times. Unless its pages are `recorded` in files, every read would
        refetch them, so they are staged first. A restart resumes from the staged pages without refetching.
        """

        def process_batch(batch: DataFrame, load: int) -> None:
            with (
                nullcontext(batch) if recorded else self._fetched_once(batch, load)
            ) as stored_pages:
                self._apply(repartition_small_scan(stored_pages), load)

        self.target.create(self.target.schema)
        self.loaded.recover()
        self.held.recover()
        # Spark starts no micro-batch without input. A heartbeat row per trigger lets a date change take effect.
        heartbeat = pages.sparkSession.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        stream_df = pages.filter(F.col("feed") == self.feed_name).unionByName(
            heartbeat.select(), allowMissingColumns=True
        )
        return start_stream(self.warehouse, self.name, stream_df, process_batch, every)

    @contextmanager
    def _fetched_once(self, batch: DataFrame, load: int) -> Iterator[DataFrame]:
        """Stage a micro-batch's pages in the checkpoint directory while they load. They are kept if interrupted."""
        spark = batch.sparkSession
        staging_root = f"{self.warehouse.progress(self.name)}/pages"
        reader = spark.read.schema(batch.schema)
        if marker_path := next(
            folders.glob_paths(spark, staging_root, f"load-{load}-*/{_FETCHED_FLAG}"),
            None,
        ):
            yield reader.parquet(marker_path.removesuffix(_FETCHED_FLAG))
            return
        staging_dir = f"{staging_root}/load-{load}-{uuid.uuid4().hex}"
        batch.write.options(**feed.PAGE_WRITE_OPTIONS).parquet(staging_dir)
        folders.touch(spark, f"{staging_dir}/{_FETCHED_FLAG}")
        yield reader.parquet(staging_dir)
        # Delete the marker first so a partially deleted directory is never treated as complete.
        for path in (f"{staging_dir}/{_FETCHED_FLAG}", staging_dir):
            file_system, hadoop_path = folders.resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)

    def _newest_day(self) -> date:
        return load_day(self.run_date or date.today())

    def _apply(self, pages: DataFrame, load: int) -> None:
        cutoff = self._newest_day()
        self._release(cutoff)
        run_concurrently(
            self.warehouse.spark,
            lambda: self.held.append(pages.filter(F.col("slice_date") > cutoff), load),
            lambda: self._load(pages.filter(F.col("slice_date") <= cutoff)),
        )

    def _release(self, cutoff: date) -> None:
        """Load buffered pages up to the cutoff, removing them from the buffer only after the load succeeds."""
        days = distinct_days(
            filter_up_to_cutoff(self.held.read(), cutoff, "slice_date"), "slice_date"
        )
        if days:
            self._load(self.held.read(days))
            self.held.replace_days(days)

    def _newer_than_loaded(self, fetched: DataFrame) -> DataFrame:
        # Small enough to broadcast: one row per calendar day.
        loaded = F.broadcast(
            self.loaded.read().withColumnRenamed("fetched_at", "loaded_fetch")
        )
        is_newer = F.col("loaded_fetch").isNull() | (
            F.col("fetched_at") > F.col("loaded_fetch")
        )
        return (
            fetched.join(loaded, "slice_date", "left")
            .filter(is_newer)
            .drop("loaded_fetch")
        )

    def _load(self, pages: DataFrame) -> None:
        """Overwrite the days that have a newer slice in `pages`, recording each chunk after it is written."""
        spark = self.warehouse.spark
        updates = collect_as_literal(
            self._newer_than_loaded(
                feed.fetched_days(pages).filter(F.col("fetched_at").isNotNull())
            )
        )
        for days in batched(
            sorted(distinct_days(updates, "slice_date")), DAYS_PER_COMMIT
        ):
            chunk_pages, slices = (
                df.filter(is_on_days("slice_date", days)) for df in (pages, updates)
            )
            with scratch_space(spark):
                records = feed.staged(
                    feed.conform(feed.slice_pages(chunk_pages, slices), self.schema)
                )
                write_accepted = partial(
                    self.target.replace_days, days, feed.accepted(records, "slice_date")
                )
                run_concurrently(
                    spark,
                    write_accepted,
                    partial(self.rejects.replace_days, days, feed.rejected(records)),
                )
            self.loaded.upsert(slices.coalesce(1), ["slice_date"])
