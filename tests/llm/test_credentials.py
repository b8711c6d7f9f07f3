from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crashcast.llm.credentials import MAX_GAP, redact, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    generate_text,
    with_conflicting_columns,
)

# All keys, passwords and hosts in this file are fake test data.
ACCESS_KEY_ID = "AKIA" + "MADEUP0" * 2 + "XY"
SECRET_KEY = "made/Up0Key1For2This3Test4Qz+Wx5Vb6Nj7Lg"
HEX = "0123456789abcdef" * 2

CASES = {
    f"{ACCESS_KEY_ID}\n{SECRET_KEY}": [
        ("access", ACCESS_KEY_ID, True),
        ("key", SECRET_KEY, True),
    ],
    f"é😀 {SECRET_KEY} then {ACCESS_KEY_ID}": [
        ("key", SECRET_KEY, True),
        ("access", ACCESS_KEY_ID, True),
    ],
    f"{ACCESS_KEY_ID}{' ' * MAX_GAP}{SECRET_KEY}": [
        ("access", ACCESS_KEY_ID, True),
        ("key", SECRET_KEY, True),
    ],
    f"{ACCESS_KEY_ID}{' ' * (MAX_GAP + 1)}{SECRET_KEY}": [
        ("access", ACCESS_KEY_ID, False)
    ],
    f"{ACCESS_KEY_ID}\n \r\n{SECRET_KEY}": [("access", ACCESS_KEY_ID, False)],
    "[first]\nuser = reader\n[second]\npass = pa$$w0rd": [],
    "DB_USER=reader\nDB_PASS=pa$$w0rd": [
        ("account", "USER=reader", True),
        ("password", "PASS=pa$$w0rd", True),
    ],
    "Server=db.example.org;Pwd=a!b;": [
        ("endpoint", "Server=db.example.org", True),
        ("password", "Pwd=a!b", True),
    ],
    "postgres://reader:s3cr!t@db.example.org:5432/x": [
        ("account", "reader", True),
        ("password", "s3cr!t", True),
        ("endpoint", "db.example.org:5432", True),
    ],
    f"192.0.2.7:8080 token: {HEX}": [
        ("endpoint", "192.0.2.7:8080", True),
        ("assign", f"token: {HEX}", True),
        ("hex", HEX, True),
    ],
    **{
        f"https://reader:{token}@example.org": [
            ("account", "reader", True),
            ("key", token, True),
        ]
        for token in (
            (SECRET_KEY.replace("/", "-") * 200)[:length] for length in (128, 129, 5000)
        )
    },
    **{
        f"https://{user}:{password}@example.org": [
            ("account", user, True),
            ("password", password, True),
            ("endpoint", "example.org", True),
        ]
        for user, password in (("reader", "s3cr!t" * 100), ("reader" * 11, "s3cr!t"))
    },
    SECRET_KEY: [],
    f"see https://example.org/?v={SECRET_KEY}": [],
    "user: reader, host: db.example.org": [],
    "user: reader pass: <yours>": [],
    "login: reader ThisIsOnlyALongNameWithoutAnyDigit": [],
    f"{generate_text(1, 50_000)} {ACCESS_KEY_ID} {SECRET_KEY}": [
        ("access", ACCESS_KEY_ID, True),
        ("key", SECRET_KEY, True),
    ],
    "user=ab pwd=cde "
    * 2000: [("account", "user=ab", True), ("password", "pwd=cde", True)]
    * 2000,
}


def strong_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the expected strong (standalone) findings by regex matching and then filtering on length."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def findings(spark):
    return dict(
        scan_secrets(
            documents(spark, [Doc(*case) for case in enumerate(CASES)])
        ).collect()
    )


@pytest.mark.parametrize("number", range(len(CASES)))
def test_weak_candidates_require_nearby_complementary_match(findings, number):
    text, expected = list(CASES.items())[number]
    assert [
        (finding.kind, text[finding.start : finding.end], finding.linked)
        for finding in findings[number]
    ] == expected


def test_reports_strong_findings_for_every_row(spark):
    rng = random.Random(4)
    fragments = [
        "token",
        "API_key",
        "toKen=",
        "ſecret",
        "passwd",
        ":",
        "=",
        " ",
        '"',
        "é",
        "AKIA",
        "ABCDEFG1",
        "abcdef012345",
        "\n\n",
    ]
    docs = [Doc(i % 900, "".join(rng.choices(fragments, k=40))) for i in range(1000)]
    docs += [*EDGE_CASE_DOCS, *[Doc(None, f"secret={HEX}")] * 400]
    rows = scan_secrets(with_conflicting_columns(documents(spark, docs))).collect()
    actual = Counter(
        (
            row.doc_id,
            *(
                (finding.kind, finding.start, finding.end)
                for finding in row.findings
                if finding.strong
            ),
        )
        for row in rows
    )
    assert actual == Counter(
        (doc.doc_id, *strong_spans(doc.text or "")) for doc in docs
    )


def test_redaction_masks_overlapping_findings_once(spark):
    docs_df = documents(
        spark,
        [Doc(1, f"é token={HEX} and {ACCESS_KEY_ID}."), Doc(2, "clean"), Doc(3, None)],
    )
    redacted_df = docs_df.join(scan_secrets(docs_df), "doc_id").select(
        "doc_id", redact(F.col("text"), F.col("findings"))
    )
    assert dict(redacted_df.collect()) == {
        1: "é [REDACTED] and [REDACTED].",
        2: "clean",
        3: None,
    }


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).isEmpty()
