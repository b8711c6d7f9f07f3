"""A full set of small input tables with frequent nulls, ties, duplicates and boundary values.

All data is synthetic, including the malformed pages, request bodies and CSV lines.
"""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from pathlib import Path

from tests.builders import (
    add_table_file,
    make_crash,
    day,
    moment,
    page,
    person,
    record,
    request,
    make_saved_model,
    make_zip_forecast,
)

ZIP_CODES = ["001", "001", "002", "0 3", " 004 ", 'a,"b', "", "   ", None]
DAYS = [
    None,
    "2024-05-06",
    "2024-11-02",
    "2025-01-01",
    "2025-04-30",
    "2025-05-01",
    "2025-05-02",
    "2025-05-31",
]
DAYS += [
    "2025-06-01",
    "2025-06-01",
    "2025-06-01",
    "2025-06-02",
    "2025-07-25",
    "2025-07-27",
]
LOAD_TIMESTAMPS = [
    "2025-01-01T00:00",
    "2025-03-09T02:30",
    "2025-06-07T05:00",
    "2025-06-14T05:00",
    "2025-06-14T05:00:00.000001",
]
LOAD_TIMESTAMPS += [
    "2025-07-01T00:00",
    "2025-07-31T23:59:59",
    "2025-08-01T00:00",
    "2025-08-02T00:00",
]
TIMES = [
    None,
    "",
    "0:00",
    "00:05",
    "0:10",
    "0:21",
    "9:5",
    "23:59",
    "24:00",
    " 8:15",
    "8:15\n",
    "8:15:00",
]
STREETS = [
    None,
    "",
    "  ",
    "ELM ROAD",
    " elm   road ",
    "Öst gata",
    "ÖST GATA",
    "\U0001f6a7 WAY",
    "Ａ WAY",
]
COUNTS = [None, -1, 0, 0, 1, 2]
DATE_STRINGS = [
    None,
    "",
    "2025-06-01",
    "2025-6-3",
    "2024-02-29",
    "2025-02-29",
    " 2025-06-01",
    "2025-06-01\n",
    "20250601",
]
DATE_STRINGS += [
    "0000-01-01",
    "1969-12-20",
    "2026-07-03",
    "2026-07-02",
    "2025-06-01T00:00:00",
    "٢025-06-01",
]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    choice = random.Random(seed).choice
    tables = {
        "crashes": _make_crashes(choice),
        "person": _make_people(choice),
        "feed_responses": _make_pages(choice),
        "backfill_requests": _make_backfill_requests(choice),
        "predictions": _make_predictions(choice),
        "zip_predictions": _make_zip_predictions(choice),
        "series_files": _make_series_files(),
        "saved_models": _make_models(choice),
        "score_requests": _make_requests(choice),
    }
    for name, rows in tables.items():
        add_table_file(folder, name, rows[::2])
        add_table_file(folder, name, rows[1::2])
    return str(folder)


def _make_crashes(choice) -> list[dict]:
    rows = [
        make_crash(
            choice([None, 1, 1, *range(1, 500)]),
            choice(DAYS),
            choice(LOAD_TIMESTAMPS),
            choice(COUNTS),
            choice(COUNTS),
            crash_time=choice(TIMES),
            borough=choice([None, "", "NORTH", " north", "SÜD"]),
            zip_code=choice(ZIP_CODES),
            latitude=choice(
                [None, 0.0, 91.0, *[-31.25 + step * 0.0003 for step in range(-6, 7)]]
            ),
            longitude=choice(
                [None, -479.0, *[-47.5 + step * 0.0004 for step in range(-4, 5)]]
            ),
            on_street_name=choice(STREETS),
            cross_street_name=choice(STREETS),
        )
        for _ in range(1200)
    ]
    return rows + rows[:80]


def _make_people(choice) -> list[dict]:
    rows = [
        person(
            choice([None, *range(1, 500)]),
            choice([None, 1, 1, 1, *range(400, 600)]),
            choice(DAYS),
            choice(LOAD_TIMESTAMPS),
            person_type=choice([None, "unknown", "Cyclist", "cyclist "]),
            person_injury=choice([None, "Injured", "Killed", "injured", "Unspecified"]),
            person_age=choice([None, -1, 0, 17, 18, 34, 35, 64, 65, 110, 111]),
        )
        for _ in range(900)
    ]
    return rows + rows[:80]


def _make_pages(choice) -> list[dict]:
    numbers = [
        "1",
        2,
        "-3",
        "007",
        "3.0",
        3.0,
        "",
        " 1",
        "+1",
        None,
        True,
        str(2**63 - 1),
        str(2**63),
        {"a": 1},
    ]
    timestamps = [
        "",
        None,
        "2025-5-2T0:0:0.1",
        "2025-05-02T24:00:00.0",
        "2025-05-02T00:00:00",
        "2025-02-30T00:00:00.000",
    ]

    def make_element(slice_date: str):
        edge_values = {
            "collision_id": choice(numbers),
            "crash_date": choice(timestamps),
            "person_age": choice(numbers),
            "latitude": choice(["1.5", -2.25, "1e2", "NaN", "1d", "1,5", "", None]),
            "zip_code": choice(["007", 7, False, 'say "{hi}": 1.50']),
            "Latitude": "x",
            "location": {"collision_id": "x"},
        }
        key = choice(list(edge_values))
        valid = record(
            choice(range(1, 30)), slice_date, unique_id=str(choice(range(99)))
        )
        return choice(
            [
                valid,
                valid,
                {**valid, key: edge_values[key]},
                choice([None, 7, "7", '{"a":1}', [valid], {}]),
            ]
        )

    invalid_bodies = [
        "",
        "null",
        '{"error":true}',
        '[{"collision_id":"1"}',
        "[] x",
        "[],[]",
        "['a']",
    ]
    pages = []
    for feed in ("crashes", "person"):
        for slice_date in [
            "2025-05-01",
            "2025-05-02",
            "2025-05-03",
            "2025-05-31",
            "2025-06-01",
            "2025-07-26",
            "2025-07-27",
        ]:
            for fetched_at in {
                "2025-06-14T05:00",
                choice(LOAD_TIMESTAMPS),
                choice(LOAD_TIMESTAMPS),
            }:
                pages += [
                    page(
                        feed,
                        slice_date,
                        [make_element(slice_date) for _ in range(25)],
                        fetched_at,
                    )
                    for _ in range(2)
                ]
            failed_at = "2025-08-03T00:00"
            pages += [
                page(feed, slice_date, [make_element(slice_date)], failed_at),
                page(feed, slice_date, choice(invalid_bodies), failed_at),
            ]
        pages += [
            page(feed, "2025-06-02", " [ ]\n"),
            page(feed, "2025-07-25", [], status=503),
        ]
    return sorted(pages, key=lambda row: (row["fetched_at"], row["response_id"]))


def _make_backfill_requests(choice) -> list[dict]:
    return [
        {
            "backfill_id": backfill_id,
            "requested_at": moment(choice(LOAD_TIMESTAMPS)),
            "table_name": choice(
                ["crashes", "person", "person", "Person", "crashes ", None]
            ),
            "start_date": choice(DATE_STRINGS),
            "end_date": choice(DATE_STRINGS),
            "dryrun": choice([False, False, True]),
        }
        for backfill_id in range(300)
    ]


def _make_predictions(choice) -> list[dict]:
    values = [None, -0.4, -2.5, 0.5, 3.5, 10.25]
    return [
        {
            "ds": ds and day(ds),
            "yhat": choice(values),
            "yhat_lower": choice(values),
            "yhat_upper": choice(values),
        }
        for ds in DAYS[:5] + DAYS[6:] * 2
    ]


def _make_zip_predictions(choice) -> list[dict]:
    days = [str(date(2025, 4, 20) + timedelta(days=offset)) for offset in range(43)]
    return [
        make_zip_forecast(
            choice(ZIP_CODES[:-1]),
            choice(days),
            choice([-1.5, -0.25, 0.0, 1.0, 2.5, 9.0]),
            published=choice(LOAD_TIMESTAMPS[:2]),
            cutoff=choice([None, None, "2025-04-19"]),
        )
        for _ in range(300)
    ]


def _make_series_files() -> list[dict]:
    lines = [
        "2025-01-01,5",
        '"2025-01-02","-6"',
        "2025-01-03,",
        '2025-01-04,""',
        "",
        "ds,y",
    ]
    lines += ["2025-1-5,1", "2025-02-30,1"]
    lines += [
        " 2025-01-06,1",
        "2025-01-07,1 ",
        '"2025-01-08,1',
        "2025-01-09,1,2",
        "2025-01-10,1.0",
        "2025-01-11,+1",
    ]
    lines += [
        f"2025-01-12,{2**63 - 1}",
        f"2025-01-13,{2**63}",
        f"2025-01-14,{-(2**63)}",
        "0000-01-01,1",
        "2025-01-15",
    ]
    contents = ["ds,y", "ds,y\n", "ds,y\n2025-01-01,1\r"]
    contents += ["ds,y\n" + "\n".join(lines), "ds,y\r\n" + "\r\n".join(lines) + "\r\n"]
    return [
        {"file_id": file_id, "file_name": "a.csv", "content": content}
        for file_id, content in enumerate(contents)
    ]


def _make_models(choice) -> list[dict]:
    variants = [
        {},
        {"changepoints": [], "delta": [], "beta_weekly": []},
        {
            "changepoints": [j / 40 for j in range(30)],
            "delta": [0.01 * (-1) ** j * j for j in range(30)],
        },
        {
            "beta_weekly": [0.01 * i for i in range(10)],
            "beta_yearly": [0.003 * i for i in range(24)],
        },
        {
            "t0": day("2025-04-30"),
            "span_days": 31,
            "history_dates": [day("2025-04-30"), day("2025-05-31")],
        },
    ]
    return [
        make_saved_model(
            model_id,
            choice(ZIP_CODES[:-2]),
            choice(["2025-01-01", "2025-03-01", "2025-05-01"]),
            choice(LOAD_TIMESTAMPS[1:5]),
            m=choice([0.5, 0.5, -1.0]),
            **choice(variants),
        )
        for model_id in range(40)
    ]


def _make_requests(choice) -> list[dict]:
    valid = '{"feature_1": "2025-06-01"}'
    bodies = [json.dumps({"feature_1": text}) for text in DATE_STRINGS]
    bodies += [
        None,
        "",
        "null",
        "{}",
        valid[:-1],
        valid + " x",
        f"[{valid}]",
        f"{valid},{valid}",
        valid.replace('"', "'"),
    ]
    bodies += [
        valid.title(),
        f" {valid}\n",
        '{"feature_1": 20250601}',
        '{"feature_1": ["2025-06-01"]}',
        json.dumps(valid),
    ]
    bodies += [
        '{"a": {"feature_1": "2025-06-01"}}',
        '{"a": [1], "feature\\u005f1": "2025\\u002d06-01"}',
    ]
    rows = [
        request(request_id, choice(bodies), choice(ZIP_CODES), choice(LOAD_TIMESTAMPS))
        for request_id in range(500)
    ]
    return rows + rows[:50] * 2
