"""Secret detection, including secrets that are only identifiable as part of a multi-part credential.

A credential has up to three parts: an identifier, a secret and an endpoint. Some patterns are strong
evidence by themselves. Others, such as a username, a host or a high-entropy string, are common in
benign text. Those weak candidates are reported only if an interval join finds a complementary
part nearby and in the same scope, which is a paragraph or a section of a configuration file.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashcast.llm.rows import digest, stage
from crashcast.llm.texts import Texts, text_bytes, with_text_columns
from crashcast.operators.joins import lookup
from crashcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

# Maximum gap, in characters, between two linked parts.
MAX_GAP = 200


@dataclass(frozen=True)
class Detector:
    """A regex for one kind of credential part, in syntax supported by both Python and RE2.

    A capture group named `part` narrows the span. A secret links to parts whose roles are in `needs`,
    and a link confirms both candidates.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    needs: tuple[str, ...] = (IDENTIFIER, ENDPOINT)
    accepts: Callable[[re.Match], bool] = bool

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans of the leftmost non-overlapping matches, filtered by `accepts`."""
        for match in filter(self.accepts, re.finditer(self.pattern, text, re.ASCII)):
            yield match.span("part" if "part" in match.re.groupindex else 0)


def _is_high_entropy(match: re.Match) -> bool:
    token = match[0]
    entropy = -sum(
        count / len(token) * math.log2(count / len(token))
        for count in Counter(token).values()
    )
    return entropy >= 4 and all(
        re.search(char_class, token) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )


def _build_setting_pattern(name: str, value: str) -> str:
    """Build a case-insensitive regex for a setting named `name` or ending in an underscore plus `name`."""
    return rf"(?i)(?:\b|_)(?P<part>(?:{name}){_ASSIGNMENT}{value})"


# Regex fragments for the separator between a setting's name and value, and for URL components.
_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_USER = r"[^\s:/@]+"
_PASSWORD = r"[^\s/@]+"
_HOST = r"[\w-]+(?:\.[\w-]+)*(?::\d+)?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_ACCOUNT_SETTINGS = (
    "login|uid|(?:user|account)(?:_?name)?|(?:user|account|client|app|key)_?s?id"
)
# Matches any value except placeholders such as <yours>, ${NAME} or ****.
_NON_PLACEHOLDER_VALUE = r"""[^\s"',;<$*{][^\s"',;]{2,}"""

# Findings with the same start offset are listed in this order.
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        strong=True,
        accepts=lambda match: len(match[2]) >= 6,
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", strong=True),
    Detector("hex", SECRET, r"[0-9a-f]{24,}", strong=True),
    Detector(
        "key",
        SECRET,
        r"[A-Za-z0-9+/_-]{24,}={0,2}",
        needs=(IDENTIFIER,),
        accepts=_is_high_entropy,
    ),
    Detector(
        "password",
        SECRET,
        _build_setting_pattern(
            "pass(?:word|wd|phrase)?|pwd|pin", _NON_PLACEHOLDER_VALUE
        ),
    ),
    Detector("password", SECRET, rf"://{_USER}:(?P<part>{_PASSWORD})@"),
    Detector("account", IDENTIFIER, rf"://(?P<part>{_USER}):{_PASSWORD}@"),
    Detector("account", IDENTIFIER, r"\bASIA[A-Z0-9]{16}\b"),
    Detector(
        "account",
        IDENTIFIER,
        _build_setting_pattern(_ACCOUNT_SETTINGS, r"[\w.@+-]{2,}"),
    ),
    Detector(
        "endpoint", ENDPOINT, rf"://(?:{_USER}(?::{_PASSWORD})?@)?(?P<part>{_HOST})"
    ),
    Detector(
        "endpoint", ENDPOINT, _build_setting_pattern("host(?:name)?|server", _HOST)
    ),
    Detector("endpoint", ENDPOINT, rf"\b{_OCTET}(?:\.{_OCTET}){{3}}:\d{{2,5}}\b"),
)

# A blank line, a section header or a document separator starts a new scope.
_SCOPE_BREAK = re.compile(r"\n(?=[ \t\r]*\n|\[[^\]\n]+\]|---)")

_FINDING_FIELDS = "start: BIGINT, detector: INT, end: BIGINT, kind: STRING, role: STRING, strong: BOOLEAN"
_CANDIDATES_SCHEMA = (
    f"parts ARRAY<STRUCT<{_FINDING_FIELDS}, needs: ARRAY<STRING>, scope: BIGINT>>"
)


def scan_secrets(docs: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Return the doc_id and findings for each row of `docs`. Texts are read once and never shuffled.

    A finding has a [start, end) span in code points, a kind, a role, and flags for whether it is strong
    and whether it is linked to a complementary part. Strong findings are always reported, weak ones only
    if linked. Findings are sorted by start, then by `DETECTORS` order, and never contain the secret itself.

    Null or empty texts have no findings. IDs may be null or duplicated, since each row is evaluated on its
    own text. Duplicate texts are linked only once. Other columns are ignored; empty input gives empty output.
    """
    if max_gap < 0:
        raise ValueError("max_gap must be at least 0")
    scanned = with_text_columns(
        docs.select("doc_id", "text"),
        _find_candidates,
        _CANDIDATES_SCHEMA,
        max_bytes=2**23,
    )
    scanned = stage(
        scanned.select(
            "doc_id",
            F.when(F.size("parts") > 0, digest(text_bytes())).alias("key"),
            "parts",
        )
    )
    candidates = scanned.select("key", F.inline("parts")).distinct()

    with_links = candidates.join(
        _link_candidates(candidates, max_gap), ["key", "start", "detector"], "left"
    )
    is_linked = F.isnotnull("linked")
    finding = F.struct(
        "start", "detector", "end", "kind", "role", "strong", is_linked.alias("linked")
    )
    sorted_findings = F.transform(
        F.sort_array(F.collect_list(finding)), lambda x: x.dropFields("detector")
    )
    findings = stage(
        with_links.filter(F.col("strong") | is_linked)
        .groupBy("key")
        .agg(sorted_findings.alias("findings"))
    )

    empty_findings = F.array().cast(findings.schema["findings"].dataType)
    clean_docs = scanned.filter(F.isnull("key")).select(
        "doc_id", empty_findings.alias("findings")
    )
    candidate_docs = lookup(scanned.filter(F.isnotnull("key")), findings, ["key"])
    return clean_docs.union(
        candidate_docs.select("doc_id", F.coalesce("findings", empty_findings))
    )


def redact(text: Column, findings: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each group of overlapping findings in the text with a single mask."""

    def mask_finding(acc: Column, finding: Column) -> Column:
        gap_text = F.substring(text, acc["end"] + 1, finding["start"] - acc["end"])
        suffix = F.when(
            finding["start"] >= acc["end"], F.concat(gap_text, F.lit(mask))
        ).otherwise("")
        end = F.greatest(acc["end"], finding["end"])
        return F.struct(F.concat(acc["text"], suffix).alias("text"), end.alias("end"))

    initial = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(
        findings,
        initial,
        mask_finding,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["end"] + 1)),
    )


def _link_candidates(candidates: DataFrame, max_gap: int) -> DataFrame:
    """Return both candidates of every link between a secret and a complementary part.

    The interval join is implemented as an equi-join on binned text offsets, so each candidate is compared
    only with the few that share its bins, regardless of how many are in its scope.
    """

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        first, last = (
            F.floor(bound / (max_gap + 64))
            for bound in (F.col("start") - margin, F.col("end") + margin)
        )
        return df.select(
            "key",
            "scope",
            F.explode(F.sequence(first, last)).alias("bin"),
            F.struct("*").alias("part"),
        )

    secrets = explode_bins(
        candidates.filter(F.col("role") == SECRET), max_gap
    ).withColumnRenamed("part", "secret")
    non_secrets = explode_bins(
        candidates.filter(F.col("role") != SECRET), 0
    ).withColumnRenamed("part", "other")
    gap = F.greatest(
        F.col("other.start") - F.col("secret.end"),
        F.col("secret.start") - F.col("other.end"),
    )
    links = secrets.join(non_secrets.hint("merge"), ["key", "scope", "bin"])
    links = links.filter(
        gap.between(0, max_gap) & F.array_contains("secret.needs", F.col("other.role"))
    )
    linked_candidates = links.select(F.inline(F.array("secret", "other")))
    return linked_candidates.select(
        "key", "start", "detector", F.lit(True).alias("linked")
    ).distinct()


def _find_candidates(texts: Texts) -> dict[str, list[list[tuple]]]:
    """Find each text's candidates, prefiltering with RE2 so spans are extracted only from the few matching texts."""
    array = texts.to_arrow()
    detector_ids_by_row = defaultdict(list)
    for detector_id, detector in enumerate(DETECTORS):
        for row in pc.indices_nonzero(
            pc.match_substring_regex(array, detector.pattern)
        ).to_pylist():
            detector_ids_by_row[row].append(detector_id)
    candidates = [[]] * len(texts)
    # Weak identifiers and endpoints alone, as in any text with a URL, can never become findings.
    trigger_ids = {
        i
        for i, detector in enumerate(DETECTORS)
        if detector.strong or detector.role == SECRET
    }
    for row, detector_ids in detector_ids_by_row.items():
        if not trigger_ids.isdisjoint(detector_ids):
            candidates[row] = list(
                _iter_candidates(
                    array[row].as_py().decode(errors="replace"), detector_ids
                )
            )
    return {"parts": candidates}


def _iter_candidates(text: str, detector_ids: list[int]) -> Iterator[tuple]:
    """Yield the candidates in a text. Weak candidates contained in another are redundant and are skipped."""
    scope_breaks = [match.start() for match in _SCOPE_BREAK.finditer(text)]
    spans = [
        (start, end, i) for i in detector_ids for start, end in DETECTORS[i].spans(text)
    ]
    max_end = 0
    for start, end, detector_id in sorted(
        spans, key=lambda span: (span[0], -span[1], span[2])
    ):
        detector = DETECTORS[detector_id]
        if detector.strong or end > max_end:
            yield start, detector_id, end, detector.kind, detector.role, detector.strong, detector.needs, bisect_right(
                scope_breaks, start
            )
        max_end = max(max_end, end)
