"""Process queued backfill calls as a batch, so that each day is fetched once even when calls overlap."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.jobs.ledger import Ledger
from crashcast.jobs.loading import append_days
from crashcast.operators.backfill_calls import summarize_call_outcomes, plan_days
from crashcast.operators.days import distinct_days
from crashcast.session import collect_as_literal, run_concurrently
from crashcast.sources.feed import PageSource
from crashcast.sources.tables import FEEDS
from crashcast.sources.warehouse import Warehouse

_SLICE_KEYS = ["table_name", "slice_date"]


def run_queue(
    warehouse: Warehouse, source: PageSource, calls: DataFrame, offered: DataFrame
) -> DataFrame:
    """Load every day covered by a valid call, attribute it to the earliest such call, and report each call's outcome.

    `offered` lists the feed and slice_date of every day that may be available at the source. Other days count
    as failed without being fetched, so a mistyped year triggers no extra requests. Rejected and dry-run calls
    load nothing. The report is built from the ledgers, so a resumed run produces the same report.
    """
    available = offered.select("feed", "slice_date").distinct().toDF(*_SLICE_KEYS)
    planned = collect_as_literal(
        plan_days(calls)
        .join(available, _SLICE_KEYS, "left_semi")
        .select(*_SLICE_KEYS, "backfill_id")
    )

    def load_table(table: str) -> DataFrame:
        table_plan = planned.filter(F.col("table_name") == table)
        append_days(
            warehouse,
            source,
            table,
            table,
            sorted(distinct_days(table_plan, "slice_date")),
        )
        return table_plan.join(Ledger(warehouse, table).slices(), "slice_date")

    slices = run_concurrently(
        warehouse.spark, *[partial(load_table, table) for table in FEEDS]
    )
    return summarize_call_outcomes(
        calls, collect_as_literal(reduce(DataFrame.union, slices))
    )
