"""Fetch daily slices from the open-data API in batch or streaming mode.

Executors fetch days in parallel and return one row per page, using the feed_responses schema.
A page that still fails after retries is returned with its status, so only that day is affected.

Credentials are read from the executors' environment to keep them out of query plans, options and logs.
"""

from __future__ import annotations

import base64
import hashlib
import http.client
import itertools
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crashcast import schedule
from crashcast.session import register_pickle_by_value
from crashcast.sources.feed import HTTP_OK, PageSource, materialize_pages
from crashcast.sources.tables import SCHEMAS

register_pickle_by_value(__name__)
register_pickle_by_value(schedule.__name__)

KEY_ENV_VAR = "CRASHCAST_FEED_KEY"
SECRET_ENV_VAR = "CRASHCAST_FEED_SECRET"
NO_RESPONSE = 0
_RETRYABLE_STATUSES = {NO_RESPONSE, HTTP_OK, 408, 429, 500, 502, 503, 504}

Transport = Callable[[urllib.request.Request, float], tuple[int, str]]


def send(request: urllib.request.Request, timeout_seconds: float) -> tuple[int, str]:
    """Send a request and return (status, body). The status is NO_RESPONSE if no readable response arrives."""
    try:
        with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
            return response.status, response.read().decode()
    except urllib.error.HTTPError as error:
        return error.code, str(error.reason)
    except (OSError, http.client.HTTPException, UnicodeDecodeError) as error:
        return NO_RESPONSE, repr(error)


@dataclass
class Share(InputPartition):
    """The (feed, day, lane) work items for one task. All partitions of a read share the same fetched_at."""

    work: list[tuple[str, date, int]]
    fetched_at: datetime


@dataclass(frozen=True)
class FeedService:
    """Client for the open-data API, with pagination and retries.

    `url` is the base URL, such as https://data.example.org/resource, and `resources` maps each feed
    to its resource name. Each day is fetched by `lanes` tasks in interleaved blocks of `page_size` records.
    `connections` caps the number of tasks to limit load on the API. `transport`
    sends a request and can be overridden, for example to use a proxy.
    """

    url: str
    resources: Mapping[str, str]
    page_size: int = 50_000
    lanes: int = 4
    connections: int = 16
    attempts: int = 4
    backoff_seconds: float = 1.0
    timeout_seconds: float = 120.0
    transport: Transport = send

    def __post_init__(self) -> None:
        if not self.url.startswith("https://"):
            raise ValueError(
                "the feed's url must use https, since credentials are sent to it"
            )
        if min(self.page_size, self.lanes, self.connections, self.attempts) < 1:
            raise ValueError(
                "page_size, lanes, connections and attempts must be at least 1"
            )

    def shares(self, feeds: Sequence[str], days: Sequence[date]) -> list[Share]:
        """Plan the input partitions for the given feeds and days, stamped with the current UTC time."""
        slices = list(itertools.product(feeds, days))
        now = datetime.now(UTC).replace(tzinfo=None)
        partitions = [
            Share([], now)
            for _ in range(min(self.connections, len(slices) * self.lanes) or 1)
        ]
        for lane, (index, (feed, day)) in itertools.product(
            range(self.lanes), enumerate(slices)
        ):
            # First lanes are the busiest, so assign them round-robin and space each day's lanes across tasks.
            partitions[
                (index + lane * len(partitions) // self.lanes) % len(partitions)
            ].work.append((feed, day, lane))
        return partitions

    def pages(self, partition: Share, strict: bool = False) -> Iterator[tuple]:
        """Fetch a partition's pages. A lane stops at its first empty or failed page; if `strict`, a failure raises.

        A partial page does not end pagination, since the API may return fewer records than requested.
        The lane then requests the remainder of its block of `page_size` records.
        """
        for feed, day, lane in partition.work:
            offset = lane * self.page_size
            while True:
                status, body, record_count = self._page(feed, day, offset)
                if strict and record_count is None:
                    raise OSError(
                        f"{feed} for {day} could not be fetched from record {offset}, last status {status}"
                    )
                page_hash = hashlib.blake2b(
                    f"{feed} {day} {partition.fetched_at} {offset}".encode(),
                    digest_size=8,
                )
                yield int.from_bytes(
                    page_hash.digest(), signed=True
                ), feed, day, partition.fetched_at, status, body
                if not record_count:
                    break
                offset += record_count
                if offset % self.page_size == 0:
                    offset += (self.lanes - 1) * self.page_size

    def _page(self, feed: str, day: date, offset: int) -> tuple[int, str, int | None]:
        """Fetch a page with retries and return (status, body, record count). The count is None on failure."""
        limit = self.page_size - offset % self.page_size
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            status, body = self.transport(
                self._request(feed, day, offset, limit), self.timeout_seconds
            )
            record_count = _json_array_length(body) if status == HTTP_OK else None
            if record_count is not None or status not in _RETRYABLE_STATUSES:
                break
        if record_count is not None and record_count > limit:
            return (
                NO_RESPONSE,
                f"asked for {limit} records and got {record_count}",
                None,
            )
        return status, body, record_count

    def _request(
        self, feed: str, day: date, offset: int, limit: int
    ) -> urllib.request.Request:
        # API query parameters. Offset pagination requires a stable sort order.
        query = {
            "$where": f"crash_date = '{day}T00:00:00'",
            "$order": ":id",
            "$limit": limit,
            "$offset": offset,
        }
        url = f"{self.url.rstrip('/')}/{self.resources[feed]}.json?{urllib.parse.urlencode(query)}"
        request = urllib.request.Request(url, headers={"Accept": "application/json"})
        if KEY_ENV_VAR in os.environ:
            token = base64.b64encode(
                f"{os.environ[KEY_ENV_VAR]}:{os.environ[SECRET_ENV_VAR]}".encode()
            )
            request.add_unredirected_header("Authorization", f"Basic {token.decode()}")
        return request


def _json_array_length(body: str) -> int | None:
    try:
        parsed = json.loads(body, object_pairs_hook=len, parse_int=len)
    except (ValueError, RecursionError):
        return None
    return len(parsed) if isinstance(parsed, list) else None


def fetch_pages(
    spark: SparkSession, client: FeedService, feeds: Sequence[str], days: Sequence[date]
) -> DataFrame:
    """Fetch pages for the given feeds and days, materializing them so downstream steps do not refetch."""
    partitions = client.shares(feeds, days)
    schema = StructType.fromDDL(SCHEMAS["feed_responses"])
    arrow_schema = to_arrow_schema(schema)

    def fetch_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id in itertools.chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            for page in client.pages(partitions[partition_id]):
                yield pa.record_batch([[value] for value in page], schema=arrow_schema)

    return materialize_pages(
        spark.range(len(partitions), numPartitions=len(partitions)).mapInArrow(
            fetch_partitions, schema
        )
    )


def make_live_page_source(spark: SparkSession, client: FeedService) -> PageSource:
    """Wrap the client as a page source for the load jobs."""
    return lambda feed, days: fetch_pages(spark, client, [feed], days)


class LiveFeed(DataSource):
    """Streaming source that fetches each day's pages once the day is old enough to load.

    The stream never revisits a day, so a persistent page failure fails the query and is retried on restart.

    Register it with `spark.dataSource.register(LiveFeed)` and read the collision_feed format. Options:

        url          base URL, as in FeedService
        resources    comma-separated feed=resource pairs
        start        first day to fetch
        run_date     reference date for computing a day's age; defaults to today

    The numeric fields of FeedService are also accepted as options, and subclasses can override `transport`.
    """

    transport = staticmethod(send)

    @classmethod
    def name(cls) -> str:
        return "collision_feed"

    def schema(self) -> str:
        return SCHEMAS["feed_responses"]

    def streamReader(self, schema) -> DataSourceStreamReader:
        options = dict(self.options)
        url, pairs, start = (
            options.pop(name) for name in ("url", "resources", "start")
        )
        resources = dict(pair.split("=", 1) for pair in pairs.split(","))
        run_date = options.pop("run_date", None)
        numeric_options = {name: json.loads(value) for name, value in options.items()}
        client = FeedService(
            url, resources, transport=self.transport, **numeric_options
        )
        return _DailyStreamReader(client, schedule.as_day(start), run_date)


@dataclass
class _DailyStreamReader(DataSourceStreamReader):
    """Stream reader whose offset is the next day to fetch."""

    service: FeedService
    first_day: date
    run_date: str | None

    def initialOffset(self) -> dict:
        return {"next_day": str(self.first_day)}

    def latestOffset(self) -> dict:
        end_day_exclusive = schedule.load_day(
            self.run_date or date.today()
        ) + timedelta(days=1)
        return {"next_day": str(max(end_day_exclusive, self.first_day))}

    def partitions(self, start: dict, end: dict) -> list[Share]:
        days = schedule.days_between(start["next_day"], end["next_day"])[:-1]
        return self.service.shares(list(self.service.resources), days)

    def read(self, partition: Share) -> Iterator[tuple]:
        return self.service.pages(partition, strict=True)
