"""Run the jobs from a scheduler or a shell: python -m crashcast --warehouse FOLDER COMMAND ..."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashcast.catalog import discover_queries, parse_query_options
from crashcast.forecasting.predict import forecast_next_day
from crashcast.jobs import backfill_queue, daily, loading, reports, training, upkeep
from crashcast.jobs.ledger import Ledger
from crashcast.operators.days import day_spine
from crashcast.schedule import as_day, cutoff_day, days_between
from crashcast.session import build_session, materialize, scratch_space
from crashcast.sources.feed import PageSource, recorded_page_source
from crashcast.sources.live_feed import FeedService, fetch_pages
from crashcast.sources.series_csv import read_series_files
from crashcast.sources.stored_table import GRAINS
from crashcast.sources.tables import FEED_KEYS, FEEDS, SCHEMAS
from crashcast.sources.warehouse import Warehouse
from crashcast.streaming.follow import STREAMS, follow

# Enough for decades of daily rows. Larger results are never truncated; they require --output.
SHOWN_ROWS = 20_000

Command = Callable[..., DataFrame | None]


def _init(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Create missing tables, either empty or seeded from a directory of Parquet tables."""
    upkeep.create_tables(warehouse, args.copy_from)


def _backfill(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Append a date range of a feed, skipping days that are already loaded."""
    source = _build_page_source(warehouse, args)
    return loading.backfill(
        warehouse, source, args.table, args.start, args.end, args.dry_run, args.again
    )


def _run_queue(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Process a table of queued backfill requests and report the outcome of each."""
    spark = warehouse.spark
    available_slices = day_spine(
        spark, args.since, date.today(), "slice_date"
    ).withColumn("feed", F.explode(F.lit(list(FEEDS))))
    requests = spark.read.schema(SCHEMAS["backfill_requests"]).parquet(args.calls)
    return backfill_queue.run_queue(
        warehouse, _build_page_source(warehouse, args), requests, available_slices
    )


def _reload(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Overwrite a date range with the feed's current data."""
    return loading.reload_days(
        warehouse, _build_page_source(warehouse, args), args.table, args.start, args.end
    )


def _catch_up(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Load the days in a date range for which a table has no rows."""
    return loading.catch_up(
        warehouse, _build_page_source(warehouse, args), args.table, args.start, args.end
    )


def _merge(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Refetch a date range and upsert it into merged_NAME, which has one row per record."""
    return loading.merge_days(
        warehouse, _build_page_source(warehouse, args), args.table, args.start, args.end
    )


def _loads(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Show a table's load status for each attempted day."""
    return Ledger(warehouse, args.table).days()


def _load_day(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Append the person feed's records from six days before the run date to the collisions table."""
    return loading.load_lagged_day(
        warehouse, _build_page_source(warehouse, args), args.run_date
    )


def _delete_day(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Delete one day's rows from a table."""
    upkeep.delete_day(warehouse, args.table, args.day)


def _add_columns(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Add feed fields to a table's schema and backfill them from recorded pages."""
    pages = warehouse.spark.read.schema(SCHEMAS["feed_responses"]).parquet(args.pages)
    upkeep.add_feed_columns(
        warehouse, pages, args.table, StructType.fromDDL(" ".join(args.columns))
    )


def _compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write the latest version of each record in a table to current_NAME."""
    upkeep.compact(
        warehouse,
        warehouse.table(args.table).read(),
        f"current_{args.table}",
        FEED_KEYS[args.table],
    )


def _train(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Train and save models, publish the next day's forecast, and merge it into the predictions."""
    published = training.train_and_publish(
        warehouse, warehouse.table("crashes").read(), args.run_date, args.by
    )
    training.merge_published(warehouse, args.by, [cutoff_day(args.run_date)])
    return published


def _backfill_forecasts(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Backfill missed training runs: train, save, publish and merge for each cutoff in a date range."""
    crashes = warehouse.table("crashes").read()
    published = training.backfill_forecasts(
        warehouse, crashes, args.first, args.last, args.by
    )
    training.merge_published(warehouse, args.by, days_between(args.first, args.last))
    return published


def _train_files(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Train and save a model for each ds,y CSV file under a path."""
    files = read_series_files(warehouse.spark, args.path)
    models = (
        training.train_uploads(warehouse, files)
        .read()
        .join(files, "file_id", "left_semi")
    )
    return forecast_next_day(models, "file_name", "status")


def _daily_run(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load both feeds, retrain, publish and merge the forecast."""
    _report_result(
        daily.run_daily_pipeline(
            warehouse, _build_page_source(warehouse, args), args.run_date
        ),
        args.output,
    )
    if failed_feeds := daily.get_failed_feeds(warehouse, args.run_date):
        raise SystemExit(
            f"could not fetch {' and '.join(failed_feeds)}; run the command again to retry"
        )


def _score(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Forecast the given dates with the models trained on the run date."""
    return reports.forecasts(warehouse, cutoff_day(args.run_date), args.dates, args.by)


def _answer(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Score a table of requests with the zip-code models trained on the run date."""
    requests = warehouse.spark.read.schema(SCHEMAS["score_requests"]).parquet(
        args.requests
    )
    return training.score_requests(warehouse, requests, cutoff_day(args.run_date))


def _review(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Show actuals alongside the trend, seasonality and prediction intervals of the models trained on the run date."""
    return reports.build_model_review(
        warehouse, warehouse.table("crashes").read(), cutoff_day(args.run_date), args.by
    )


def _score_files(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Forecast the given dates with the models trained on CSV files."""
    return reports.forecast_uploads(warehouse, args.dates)


def _tiles(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Show a day's actual and forecast collision counts and their difference."""
    return reports.tiles(warehouse, args.day)


def _chart(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Show daily person and collision counts alongside the forecasts for a date range."""
    return reports.chart(warehouse, args.start, args.day)


def _map(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Show a day's geolocated collisions with the people involved and severity."""
    return reports.get_map_points(warehouse, args.day)


def _build_map(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write the map points for all dates to the map_layer table."""
    upkeep.build_map_layer(
        warehouse, warehouse.table("crashes").read(), warehouse.table("person").read()
    )


def _follow(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Update a table incrementally by streaming new files from a directory of input tables."""
    follow(warehouse, args.data_dir, args.table, args.every, args.own_models)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in query on a directory of input tables. No warehouse is required."""
    query = discover_queries()[args.name]
    try:
        options = parse_query_options(query, _parse_key_value_pairs(args.set))
    except ValueError as error:
        raise SystemExit(str(error)) from error
    return query(spark, args.data_dir, **options)


def _parse_key_value_pairs(pairs: Sequence[str]) -> dict[str, str]:
    return dict(pair.partition("=")[::2] for pair in pairs)


def _build_page_source(warehouse: Warehouse, args: argparse.Namespace) -> PageSource:
    """Build a page source from the CLI arguments. It is opened lazily because a dry run reads no pages."""

    def fetch(feed: str, days: Sequence[date]) -> DataFrame:
        spark = warehouse.spark
        resources = _parse_key_value_pairs(args.resource)
        if args.pages:
            return recorded_page_source(
                spark.read.schema(SCHEMAS["feed_responses"]).parquet(args.pages)
            )(feed, days)
        if not args.url or not resources.get(feed):
            raise SystemExit(f"give either --pages, or --url and --resource {feed}=ID")
        client = FeedService(
            args.url, resources, args.page_size, args.lanes, args.connections
        )
        return fetch_pages(spark, client, [feed], days)

    return fetch


def _build_parser() -> argparse.ArgumentParser:
    source_args, range_args, run_args, group_args, day_args, dates_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    source_args.add_argument(
        "--url", help="where the open-data service keeps its resources"
    )
    source_args.add_argument(
        "--resource",
        action="append",
        default=[],
        metavar="FEED=ID",
        help="the resource of a feed",
    )
    source_args.add_argument(
        "--connections",
        type=int,
        default=FeedService.connections,
        help="the most requests at once",
    )
    source_args.add_argument(
        "--lanes",
        type=int,
        default=FeedService.lanes,
        help="tasks that share the pages of a day",
    )
    source_args.add_argument(
        "--page-size",
        type=int,
        default=FeedService.page_size,
        help="records to ask for at once",
    )
    source_args.add_argument(
        "--pages",
        help="a Parquet table of recorded pages to read instead of the service",
    )
    range_args.add_argument("table", choices=FEEDS)
    range_args.add_argument("start", type=as_day, help="the first day, as YYYY-MM-DD")
    range_args.add_argument("end", type=as_day, help="the last day")
    run_args.add_argument(
        "--run-date", type=as_day, default=date.today(), help="today by default"
    )
    group_args.add_argument(
        "--by",
        action="append",
        default=[],
        choices=["borough", "zip_code"],
        help="one series each",
    )
    day_args.add_argument(
        "--day",
        type=as_day,
        default=cutoff_day(date.today()),
        help="the newest settled day by default",
    )
    dates_args.add_argument("dates", type=as_day, nargs="+", metavar="DATE")

    parser = argparse.ArgumentParser(
        prog="crashcast", description="Load and forecast traffic collisions."
    )
    parser.add_argument(
        "--warehouse", help="the folder of tables, models and forecasts"
    )
    parser.add_argument(
        "--grain",
        choices=GRAINS,
        default="month",
        help="how new tables are partitioned",
    )
    parser.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("init", _init).add_argument(
        "--copy-from", help="a folder with crashes, person and predictions"
    )
    backfill_parser = add_command("backfill", _backfill, range_args, source_args)
    backfill_parser.add_argument(
        "--dry-run", action="store_true", help="list the days and load nothing"
    )
    backfill_parser.add_argument(
        "--again", action="store_true", help="append loaded days a second time"
    )
    queue_parser = add_command("run-queue", _run_queue, source_args)
    queue_parser.add_argument("calls", help="a Parquet table of backfill requests")
    queue_parser.add_argument(
        "--since", type=as_day, required=True, help="the first day that the service has"
    )
    add_command("reload", _reload, range_args, source_args)
    add_command("catch-up", _catch_up, range_args, source_args)
    add_command("merge", _merge, range_args, source_args)
    add_command("loads", _loads).add_argument("table", choices=upkeep.FEED_BY_TABLE)
    add_command("load-day", _load_day, run_args, source_args)
    delete_parser = add_command("delete-day", _delete_day)
    delete_parser.add_argument("table", choices=upkeep.FEED_BY_TABLE)
    delete_parser.add_argument("day", type=as_day)
    add_columns_parser = add_command("add-columns", _add_columns)
    add_columns_parser.add_argument("table", choices=upkeep.FEED_BY_TABLE)
    add_columns_parser.add_argument(
        "columns", nargs="+", help="such as: report_channel STRING, vehicles BIGINT"
    )
    add_columns_parser.add_argument(
        "--pages", required=True, help="a Parquet table of recorded pages"
    )
    add_command("compact", _compact).add_argument("table", choices=FEEDS)
    add_command("train", _train, run_args, group_args)
    backfill_forecasts_parser = add_command(
        "backfill-forecasts", _backfill_forecasts, group_args
    )
    backfill_forecasts_parser.add_argument(
        "first", type=as_day, help="the first cutoff, as YYYY-MM-DD"
    )
    backfill_forecasts_parser.add_argument("last", type=as_day, help="the last cutoff")
    add_command("train-files", _train_files).add_argument("path")
    add_command("daily-run", _daily_run, run_args, source_args)
    add_command("score", _score, dates_args, run_args, group_args)
    add_command("answer", _answer, run_args).add_argument(
        "requests", help="a Parquet table of scoring requests"
    )
    add_command("review", _review, run_args, group_args)
    add_command("score-files", _score_files, dates_args)
    add_command("tiles", _tiles, day_args)
    add_command("chart", _chart, day_args).add_argument("start", type=as_day)
    add_command("map", _map, day_args)
    add_command("build-map", _build_map)
    follow_parser = add_command("follow", _follow)
    follow_parser.add_argument("table", choices=STREAMS)
    follow_parser.add_argument("data_dir", help="the folder of input tables")
    follow_parser.add_argument(
        "--every", help='keep running, with a batch every "5 minutes" for example'
    )
    follow_parser.add_argument(
        "--own-models",
        action="store_true",
        help="answer with the models that train saved",
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="as listed in QUERIES.md",
    )
    query_parser.add_argument("data_dir", help="the folder of input tables")
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="such as cutoff=2025-03-01",
    )
    return parser


def _report_result(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    elif (display_df := materialize(result.limit(SHOWN_ROWS + 1))).count() > SHOWN_ROWS:
        raise SystemExit(
            f"the result has over {SHOWN_ROWS} rows, too many to print; ask for it with --output"
        )
    else:
        display_df.orderBy(*display_df.columns).show(SHOWN_ROWS, truncate=False)
    failed_count = (
        result.filter(F.col("status") == "failed").count()
        if "failed_fetches" in result.columns
        else 0
    )
    if failed_count:
        raise SystemExit(
            f"{failed_count} day(s) could not be fetched; run the command again to retry them"
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print or write its result. Exit with an error if any day fails to load."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    needs_warehouse = args.action is not _query
    if needs_warehouse and not args.warehouse:
        parser.error("this command needs --warehouse")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crashcast").setLevel(logging.INFO)
    spark = build_session()
    with scratch_space(spark):
        result = args.action(
            Warehouse(spark, args.warehouse, args.grain) if needs_warehouse else spark,
            args,
        )
        if result is not None:
            _report_result(result, args.output)
