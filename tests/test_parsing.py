"""Tests for parsing feed pages, JSON records and CSV files. The malformed inputs are synthetic."""

from __future__ import annotations

import json
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from crashcast.functions.json_text import (
    is_json_array,
    json_elements,
    json_keys,
    get_json_string_field,
)
from crashcast.plans.series_sql import SERIES_LINES
from crashcast.sources import feed, series_csv
from crashcast.sources.series_csv import observations, read_series_files
from crashcast.sources.tables import read_table
from tests.awkward_tables import write_edge_case_tables
from tests.builders import day, make_df, page, resolve_schema
from tests.comparison import assert_matches_sql


def apply_to_strings(spark, column_fn, texts: list) -> list:
    df = make_df(spark, "text STRING", [(text,) for text in texts])
    return [value for (value,) in df.select(column_fn(F.col("text"))).collect()]


def conform_records(spark, schema: str, records: list[str]) -> list:
    pages = make_df(
        spark,
        "feed_responses",
        [page("crashes", "2024-01-05", f"[{','.join(records)}]")],
    )
    with_text, without_text = (
        feed.conform(pages, resolve_schema(schema), keep_text)
        for keep_text in (True, False)
    )
    rows = sorted(with_text.drop("record").collect())
    assert sorted(without_text.collect()) == rows
    return [row.bad_columns or tuple(row.row) for row in rows]


def test_is_json_array_accepts_only_complete_strict_arrays(spark):
    valid = ["[]", ' [1, "a", null, {"b": [2]}]\r\n', "[[]]"]
    invalid = [None, "", "[", "[1,]", "[]]", "[] []", "[],[]", '[],"a":[]']
    invalid += ["['a']", "[NaN]", "[01]", '["a\tb"]', "{}", "null"]
    assert apply_to_strings(spark, is_json_array, valid + invalid) == [True] * len(
        valid
    ) + [False] * len(invalid)


def test_json_elements_preserves_raw_text(spark):
    elements = [
        '{"a":1.50,"b":[-0,1E3],"c|":"|x\\"1|"}',
        '"7"',
        "7.0",
        "null",
        "true",
        '"{\\"a\\":1}"',
        '["|"]',
        '""',
    ]
    bodies = [f"[{' , '.join(elements)}]", *[f"[{element}]" for element in elements]]
    assert apply_to_strings(spark, json_elements, bodies) == [
        elements,
        *[[element] for element in elements],
    ]


def test_repeated_keys_are_deduplicated_keeping_last_value(spark):
    assert apply_to_strings(
        spark, json_keys, ['{"a":1,"a":null,"A":{"b":2}}', "[]", '"{}"']
    ) == [["a", "A"], None, None]
    bodies = ['{"a":1,"a":"x"}', '{"a":"x","a":1}']
    assert apply_to_strings(
        spark, lambda text: get_json_string_field(text, "a"), bodies
    ) == ["x", None]


def test_invalid_request_bodies_return_null_without_raising(spark):
    values = [
        '{"b":1,"b":2}',
        "1e999",
        "9" * 2000,
        "[" * 900 + "]" * 900,
        "[" * 5000,
        '"\\x"',
        '"\x00"',
        "NaN",
        "",
    ]
    bodies = [f'{{"a":{value}}}' for value in values] + [
        "]",
        '{"a":"x"}]',
        '{"a":"x"},',
        ",",
    ]
    assert apply_to_strings(
        spark, lambda text: get_json_string_field(text, "a"), bodies
    ) == [None] * len(bodies)


def test_oversized_number_invalidates_only_its_record(spark):
    assert conform_records(
        spark, "id BIGINT", [f'{{"id":{"9" * 2000}}}', '{"id":1}']
    ) == ["id", (1,)]


PARSER_LIMIT_CASES = {
    "deep": f'"extra":{"[" * 1100}"],:"{"]" * 1100}',
    "long key": f'"{"k" * 60_000}":1',
    "long number": f'"extra":{"9" * 1200}',
}


@pytest.mark.parametrize("member", PARSER_LIMIT_CASES.values(), ids=PARSER_LIMIT_CASES)
def test_exceeding_parser_limits_loses_no_data(spark, member):
    records = [
        f'{{"id":1,{member},"\\u0069d":"2","name":"a\\"b"}}',
        '{"name":1.50,"id":null}',
        '{"id":"x"}',
        "null",
    ]
    body = f"[{' , '.join(records)}]"
    mutated = [
        body[:-1],
        f"{body},[]",
        f'{body},"a":[]',
        f"{body}]",
        body.replace("null", "nul"),
        body.replace("kk", "\t"),
    ]
    assert apply_to_strings(spark, is_json_array, [body, *mutated]) == [
        True,
        *(text == body for text in mutated),
    ]
    (elements,) = apply_to_strings(spark, json_elements, [body])
    assert [text.replace("\\u0069", "i") for text in elements] == [
        text.replace("\\u0069", "i") for text in records
    ]
    assert conform_records(spark, "id BIGINT, name STRING", records) == [
        (2, 'a"b'),
        (None, "1.50"),
        "id",
        "*",
    ]
    assert apply_to_strings(spark, json_keys, records[:1]) == [
        ["id", member.split('"')[1], "name"]
    ]
    assert apply_to_strings(
        spark, lambda text: get_json_string_field(text, "name"), records[:2]
    ) == ['a"b', None]


def test_body_cannot_spoof_end_sentinel(spark):
    assert apply_to_strings(
        spark, is_json_array, ['[{"collision_id":"1"}],["end of the JSON text"]']
    ) == [False]


def test_very_long_value_is_not_truncated(spark):
    text = "x" * 21_000_000
    assert conform_records(spark, "name STRING", [f'{{"name":"{text}"}}', "0"]) == [
        (text,),
        "*",
    ]


def test_records_conform_to_target_schema(spark):
    cases = {
        '{"id":"1","on":"2024-01-05T00:00:00.000","at":"40.7"}': (
            1,
            day("2024-01-05"),
            40.7,
            None,
        ),
        '{"id":2,"on":"2024-1-5T23:59:59.123456","extra":{"id":"x"}}': (
            2,
            day("2024-01-05"),
            None,
            None,
        ),
        '{"id":"-03","on":"","AT":"x","name":null}': (-3, None, None, None),
        '{"at":-1.5e2,"name":10.50}': (None, None, -150.0, "10.50"),
        '{"name":" a\\u00e9\\n"}': (None, None, None, " aé\n"),
        '{"on":"2024-01-05T00:00:00"}': "on",
        '{"on":"2024-01-05T00:00:60.0"}': "on",
        '{"on":"2024-01-05T00:00:00.1234567"}': "on",
        '{"id":1e2}': "id",
        '{"on":"2024-02-30T00:00:00.000","id":3.0,"at":"Infinity"}': "at,id,on",
        '"{}"': "*",
    }
    assert conform_records(
        spark, "id BIGINT, `on` DATE, at DOUBLE, name STRING", list(cases)
    ) == list(cases.values())


def test_parsing_random_pages_matches_python_json(spark):
    rng = random.Random(14)
    scalars = [
        "1",
        "-0",
        "1.50",
        "2E3",
        "-7e-1",
        str(2**70),
        "true",
        "null",
        '""',
        '"12"',
        '"a:1.0,"',
        '"|"',
        '"3|"',
    ]
    scalars += [
        json.dumps(text) for text in ('{"id":1}', "é\\", '"name": 1.0}', "\U0001f6a7")
    ]

    def pad(text: str) -> str:
        return rng.choice(["", "", " ", "\n\t"]) + text + rng.choice(["", "", " "])

    def make_element() -> str:
        values = {
            "id": rng.choice(scalars),
            "name": rng.choice(scalars),
            "Name": "5.10",
            "more": '{"id":[1.0,{}]}',
        }
        members = [
            f"{pad(json.dumps(key))}:{pad(values[key])}"
            for key in rng.sample(list(values), 2)
        ]
        return pad(
            rng.choice([*[f"{{{','.join(members)}}}"] * 8, rng.choice(scalars), "[{}]"])
        )

    def get_expected(element: object) -> object:
        if not isinstance(element, dict):
            return "*"
        raw_id, name = (
            "true" if element.get(key) is True else element.get(key)
            for key in ("id", "name")
        )
        if raw_id is None:
            return None, name
        return (int(raw_id), name) if re.fullmatch(r"-?\d{1,18}", raw_id) else "id"

    bodies = [
        f"[{','.join(make_element() for _ in range(rng.randrange(4)))}]"
        for _ in range(1500)
    ]
    pages = make_df(
        spark,
        "feed_responses",
        [page("crashes", "2024-01-05", body) for body in bodies],
    )
    rows = (
        feed.conform(pages, resolve_schema("id BIGINT, name STRING"))
        .orderBy("response_id", "position")
        .collect()
    )
    elements = [
        element
        for body in bodies
        for element in json.loads(body, parse_int=str, parse_float=str)
    ]
    assert [row.bad_columns or tuple(row.row) for row in rows] == [
        get_expected(element) for element in elements
    ]
    without_text = sorted(
        feed.conform(
            pages, resolve_schema("id BIGINT, name STRING"), with_text=False
        ).collect()
    )
    assert [row.bad_columns or tuple(row.row) for row in without_text] == [
        get_expected(element) for element in elements
    ]
    for result in (
        rows,
        feed.records(pages).orderBy("response_id", "position").collect(),
    ):
        assert [json.loads(row.record) for row in result] == [
            element for body in bodies for element in json.loads(body)
        ]


def test_conforms_boolean_decimal_and_nested_types(spark):
    records = [
        '{"flag":true,"cost":"1.25","tags":["a"],"place":{"x":1}}',
        '{"flag":"maybe","tags":"a"}',
    ]
    schema = (
        "flag BOOLEAN, cost DECIMAL(5, 2), tags ARRAY<STRING>, place STRUCT<x: INT>"
    )
    assert conform_records(spark, schema, records) == [
        (True, Decimal("1.25"), ["a"], (1,)),
        "flag,tags",
    ]


def test_reads_csv_files_from_disk(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(
        b"ds,y\r\n2025-01-01,4\r\nbroken\r\n2025-01-02,5\r\n"
    )
    (tmp_path / "two.csv").write_bytes(b"ds,y\n2025-01-01,6")
    rows = observations(read_series_files(spark, str(tmp_path))).collect()
    assert sorted((row.line_no, row.y) for row in rows) == [(2, 4), (2, 6), (4, 5)]
    assert len({row.file_id for row in rows}) == 2


def test_chunking_large_files_preserves_line_numbers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(series_csv, "LARGE_FILE_BYTES", 100)
    monkeypatch.setattr(series_csv, "PIECE_LINES", 3)
    data_dir = write_edge_case_tables(tmp_path)
    lines = series_csv.parse_lines(read_table(spark, data_dir, "series_files"))
    assert_matches_sql(lines, data_dir, SERIES_LINES)
    assert (
        lines.select("file_id", F.spark_partition_id())
        .distinct()
        .filter("file_id = 3")
        .count()
        > 1
    )
