"""Small synthetic text corpora for tests, including edge-case rows."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.llm.texts import Texts
from crashcast.session import literal_rows
from tests.comparison import collect_rows

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es ing tion ly ble".split(),
    "de": "en er ch ein sch ung ge be ver lich heit keit ä ö ü ß".split(),
    "ru": "то на ст но ов ен ра во ко ро ни ли по ка ть ый".split(),
}

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row_key rows copies copy_no doc original key count size score lang_pred fingerprint removed kept leaks "
    "parts rank target draw first hub n_links component_id detail_row_key"
).split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, every: int, seed: int = 0) -> str:
    """Replace every nth word with a placeholder token, where n is `every`."""
    return " ".join(
        f"x{seed}y{i}" if i % every == every - 1 else word
        for i, word in enumerate(text.split())
    )


EDGE_CASE_DOCS = [
    Doc(9001, None),
    Doc(9002, ""),
    Doc(9003, " \t\r\n\x0b\x0c "),
    Doc(9004, "12 345 ?! ́"),
    Doc(9005, "Word"),
    Doc(9006, generate_text(9006, 70), lang=None, source=None),
    Doc(None, generate_text(9007, 70)),
    Doc(None, None, None, None),
    *[Doc(9008, generate_text(9008, 70))] * 3,
    Doc(9009, generate_text(9009, 70)),
    Doc(9009, generate_text(9010, 70)),
    Doc(-(2**63), "ÄRGER mit \x00 İ 😀 日本語 " + generate_text(9011, 70, "de"), "de"),
    Doc(9012, generate_text(9012, 60_000)),
]


def documents(
    spark: SparkSession, docs: Iterable[Doc], num_partitions: int = 2
) -> DataFrame:
    return literal_rows(
        spark, docs, "doc_id BIGINT, text STRING, lang STRING, source STRING"
    ).coalesce(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that conflict with the operators' column names, a column with a dotted name and a map column."""
    extra_columns = [F.lit("own").alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"]]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def assert_columns_preserved(result: DataFrame, replaced: Iterable[str] = ()) -> None:
    names = [
        f"`{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"] if name not in replaced
    ]
    assert set(collect_rows(result.select(names))) == {("own",) * len(names)}
    assert len(set(result.columns)) == len(result.columns)


def count_documents(df: DataFrame) -> Counter:
    """Count the occurrences of each document."""
    return Counter(Doc(*row) for row in collect_rows(df.select(*Doc._fields)))


def make_texts(*strings: str) -> Texts:
    return Texts.of([text.encode() for text in strings])
