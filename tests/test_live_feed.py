"""Tests for the live feed source, using a fake transport so that no network connections are opened."""

from __future__ import annotations

import base64
import json
import urllib.error
import urllib.parse
import urllib.request
from collections import Counter
from pathlib import Path
from unittest import mock

import pytest

from crashcast.jobs.loading import backfill
from crashcast.session import register_pickle_by_value
from crashcast.sources import live_feed
from crashcast.sources.live_feed import FeedService, LiveFeed, make_live_page_source
from crashcast.streaming.ingest import FeedIngest
from crashcast.streaming.runner import await_all
from tests.builders import day, resolve_schema
from tests.stops import stopped_at_write

register_pickle_by_value(__name__)

URL = "https://data.example.org/resource"
OPTIONS = {
    "url": URL,
    "resources": "person=abcd-1234",
    "backoff_seconds": "0",
    "page_size": "2",
    "lanes": "1",
}


def service(request, timeout_seconds):
    """Serve n records for day n of a month. Day 3 always returns HTTP 500 after its first page."""
    query = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(request.full_url).query))
    timestamp = query["$where"].split("'")[1]
    offset = int(query["$offset"])
    records = [
        {"unique_id": str(n), "crash_date": f"{timestamp}.000"}
        for n in range(int(timestamp[8:10]))
    ]
    if len(records) == 3 and offset:
        return 500, "Internal Server Error"
    return 200, json.dumps(records[offset : offset + int(query["$limit"])])


class FakeLiveFeed(LiveFeed):
    transport = staticmethod(service)


def make_feed_client(transport, url=URL, **settings) -> FeedService:
    settings = {"page_size": 2, "lanes": 1, "backoff_seconds": 0} | settings
    return FeedService(url, {"person": "abcd-1234"}, transport=transport, **settings)


def fetch(transport, slice_date="2025-05-01", **settings) -> list[tuple]:
    client = make_feed_client(transport, **settings)
    return [
        page
        for partition in client.shares(["person"], [day(slice_date)])
        for page in client.pages(partition)
    ]


@pytest.mark.parametrize("lanes", [1, 3])
@pytest.mark.parametrize("records", [1, 4, 9])
def test_pagination_returns_each_record_once(records, lanes):
    pages = fetch(service, f"2025-05-0{records}", lanes=lanes, connections=2)
    assert sorted(
        int(record["unique_id"]) for page in pages for record in json.loads(page[5])
    ) == list(range(records))
    assert (
        len({page[0] for page in pages}) == len(pages)
        and len({page[3] for page in pages}) == 1
    )


@pytest.mark.parametrize("lanes", [1, 4])
@pytest.mark.parametrize("page_size", [400, 1200, 50_000])
def test_fetches_all_records_when_server_caps_page_size(page_size, lanes):
    def capped_transport(request, timeout_seconds):
        query = dict(
            urllib.parse.parse_qsl(urllib.parse.urlsplit(request.full_url).query)
        )
        return 200, json.dumps(
            list(range(2500))[int(query["$offset"]) :][
                : min(int(query["$limit"]), 1000)
            ]
        )

    pages = fetch(capped_transport, page_size=page_size, lanes=lanes)
    assert sorted(record for page in pages for record in json.loads(page[5])) == list(
        range(2500)
    )
    assert len({page[0] for page in pages}) == len(pages)


def test_fetch_fails_when_server_ignores_limit():
    assert [page[4] for page in fetch(mock.Mock(return_value=(200, "[1, 2, 3]")))] == [
        live_feed.NO_RESPONSE
    ]


def test_request_includes_date_filter_and_credentials(monkeypatch):
    # Dummy credentials for this test.
    monkeypatch.setenv(live_feed.KEY_ENV_VAR, "name")
    monkeypatch.setenv(live_feed.SECRET_ENV_VAR, "word")
    transport = mock.Mock(return_value=(200, "[]"))
    fetch(transport)
    request = transport.call_args.args[0]
    assert urllib.parse.unquote_plus(request.full_url) == (
        f"{URL}/abcd-1234.json?$where=crash_date = '2025-05-01T00:00:00'&$order=:id&$limit=2&$offset=0"
    )
    assert request.unredirected_hdrs == {
        "Authorization": f"Basic {base64.b64encode(b'name:word').decode()}"
    }


def test_retries_only_transient_errors():
    flaky = mock.Mock(
        side_effect=[
            (429, ""),
            (0, "timed out"),
            (200, '[{"cut'),
            (200, "[{}]"),
            (200, "[]"),
        ]
    )
    assert [page[4:] for page in fetch(flaky)] == [(200, "[{}]"), (200, "[]")]
    forbidden = mock.Mock(return_value=(403, "Forbidden"))
    assert [page[4] for page in fetch(forbidden)] == [403] and forbidden.call_count == 1


@pytest.mark.parametrize(
    ("error", "status"),
    [
        (urllib.error.HTTPError(URL, 503, "busy", {}, None), 503),
        (TimeoutError(), live_feed.NO_RESPONSE),
    ],
)
def test_send_maps_exceptions_to_status_codes(error, status):
    with mock.patch("urllib.request.urlopen", side_effect=error):
        assert live_feed.send(urllib.request.Request(URL), 1)[0] == status


def test_rejects_non_https_url():
    with pytest.raises(ValueError, match="https"):
        fetch(service, url="http://data.example.org")


def test_live_backfill_skips_only_failed_day(spark, warehouse):
    table = warehouse.table("person").create(resolve_schema("person"))
    source = make_live_page_source(spark, make_feed_client(service))
    report = backfill(warehouse, source, "person", "2025-05-02", "2025-05-05")
    assert [row.status for row in sorted(report.collect())] == [
        "loaded",
        "failed",
        "loaded",
        "loaded",
    ]
    assert table.read().count() == 2 + 4 + 5


def test_stream_fetches_each_eligible_day_once_across_restarts(
    spark, warehouse, tmp_path
):
    request_log = tmp_path / "requests"

    class RequestLoggingFeed(FakeLiveFeed):
        @staticmethod
        def transport(request, timeout_seconds):
            with request_log.open("a") as log:
                log.write(f"{request.full_url}\n")
            return service(request, timeout_seconds)

    spark.dataSource.register(RequestLoggingFeed)
    for run_date, expected_count in (
        ("2025-05-11", 4 + 5),
        ("2025-05-13", 4 + 5 + 6 + 7),
    ):
        pages = spark.readStream.format(FakeLiveFeed.name()).load(
            start="2025-05-04", run_date=run_date, **OPTIONS
        )
        ingest = FeedIngest(
            warehouse, "person", "slices", resolve_schema("person"), run_date
        )
        if run_date == "2025-05-11":
            with stopped_at_write("slices"):
                await_all(ingest.start(pages))
        await_all(ingest.start(pages))
        assert ingest.target.read().count() == expected_count
    assert len(list(Path(warehouse.progress("slices")).glob("pages/*"))) == 1
    assert ingest.target.read().select("loaded_at").distinct().count() == 2
    assert set(Counter(request_log.read_text().split()).values()) == {1}


def test_stream_raises_on_failed_day():
    reader = FakeLiveFeed(
        {**OPTIONS, "start": "2025-05-03", "run_date": "2025-05-09"}
    ).streamReader(None)
    (partition,) = reader.partitions(reader.initialOffset(), reader.latestOffset())
    with pytest.raises(OSError, match="last status 500"):
        list(reader.read(partition))
