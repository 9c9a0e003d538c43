"""Detect credentials and classify them by how many owners and repositories contain them.

A value shared by many unrelated owners is assumed to be copied from documentation. A random-looking value with a
single owner, in any number of repositories, is probably that owner's live credential. The scan task emits only
hashes and offsets of the values, never the plaintext.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, monotonically_increasing_id

from shelfwright.llm.batches import make_arrow_udf
from shelfwright.llm.rows import TEXT_EXPR, ROW_STRUCT_EXPR, row_key, flatten_row_struct
from shelfwright.toolkit.relational import aggregate, assign, join_lookup
from shelfwright.toolkit.workspace import materialize

# Secret kinds that are always reported, in tie-breaking order. Each maps to a regex whose last group captures
# the value, and the minimum length of that value.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}

REDACTION_MARKERS = {
    "live": "[SECRET]",
    "example": "[EXAMPLE]",
    "placeholder": "[PLACEHOLDER]",
}

_BARE_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")

# The prefilter has no false negatives, because a bare token must contain a digit to be a candidate.
_PREFILTER_PATTERN = "|".join(
    [
        *(f"(?:{pattern})" for pattern, _ in PATTERNS.values()),
        r"\d[\w+/-]{8}",
        r"[\w+/-]{8}\d",
    ]
)

# Common placeholders used instead of real credentials.
_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|placeholder|change_?me|your|redacted|xxxx|000000|123456|abcdef",
    re.I,
)

_SUBTOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")

_SPAN_FIELDS = "start: bigint, end: bigint, match_start: bigint, kind: string"
_ARROW_SPAN_FIELDS = {
    "start": pa.int64(),
    "end": pa.int64(),
    "match_start": pa.int64(),
    "kind": pa.string(),
}
_CANDIDATES_TYPE = (
    f"array<struct<{_SPAN_FIELDS}, value_hash: binary, looks_live: boolean>>"
)
_ARROW_CANDIDATE_TYPE = pa.struct(
    {**_ARROW_SPAN_FIELDS, "value_hash": pa.binary(), "looks_live": pa.bool_()}
)


def scan_secrets(
    docs: DataFrame,
    repository: str | Column = "source",
    owner: str | Column = "substring_index(source, '/', 1)",
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> DataFrame:
    """Return ``doc_id``, ``row_key`` and a ``secrets`` array, sorted by start then kind priority, for each row.

    Each secret has a ``kind``, the code point offsets ``start`` and ``end`` (exclusive) of its value, the
    ``n_repositories`` and ``n_owners`` with that value across ``docs``, and a ``verdict``. The verdict is ``example``
    if both counts meet their thresholds; otherwise a heuristic on the value picks ``live`` or ``placeholder``. Kinds
    in ``PATTERNS`` are always reported. Other random-looking strings are reported as ``bare``, and only if live.
    The full match spans ``match_start`` to ``end``; for ``assign`` it includes the name before the value.

    ``repository`` and ``owner`` are expressions; by default ``source`` is parsed as ``owner/repository``. Null
    counts as a distinct name. Texts are scanned in full, and null or empty texts have no secrets. Rows with null or
    duplicate ids each get a result, and duplicates do not inflate the counts. Other columns are ignored.
    """
    scan_udf = make_arrow_udf(docs.sparkSession, _scan, _CANDIDATES_TYPE)
    annotated = assign(
        docs,
        repository=repository,
        owner=owner,
        row_key=row_key(),
        candidates=scan_udf(expr(TEXT_EXPR)),
    )
    annotated = annotated.select(
        "doc_id", "row_key", "repository", "owner", "candidates"
    )
    scanned = materialize(annotated.withColumn("serial", monotonically_increasing_id()))

    candidates = scanned.selectExpr(
        "*", "posexplode(candidates) AS (place, found)"
    ).selectExpr("*", "found.*")
    is_example = f"n_owners >= {min_example_owners} AND n_repositories >= {min_example_repositories}"
    classified = assign(
        join_lookup(
            candidates,
            _count_owners_and_repositories(candidates),
            "value_hash",
            "inner",
        ),
        verdict=f"CASE WHEN {is_example} THEN 'example' WHEN looks_live THEN 'live' ELSE 'placeholder' END",
    )
    secret_expr = "struct(place, struct(kind, start, end, n_repositories, n_owners, verdict, match_start) AS secret)"
    reported_expr = (
        f"collect_list({secret_expr}) FILTER (WHERE kind <> 'bare' OR verdict = 'live')"
    )
    findings = aggregate(
        classified,
        ["serial", "doc_id", "row_key"],
        secrets=f"sort_array({reported_expr}).secret",
    )
    clean_docs = scanned.filter("size(candidates) = 0").selectExpr(
        "doc_id", "row_key", "array() AS secrets"
    )
    return findings.drop("serial").unionByName(clean_docs)


def redact_secrets(
    docs: DataFrame,
    scan_results: DataFrame,
    markers: Mapping[str, str] = REDACTION_MARKERS,
) -> DataFrame:
    """Replace each secret that ``scan_secrets`` found in these documents' ``text`` with the marker for its verdict.

    Secrets whose verdict has no marker are not redacted. Overlapping secrets are merged under the first one's
    marker. All rows are returned; other columns and texts without secrets, including nulls, are unchanged. Only
    texts that may contain a secret are shuffled.
    """

    def redact(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), secrets.to_pylist())
        return pa.array(
            [
                spans and "".join(_iter_redacted_segments(text, spans, markers))
                for text, spans in pairs
            ],
            pa.string(),
        )

    spark = docs.sparkSession
    is_candidate = make_arrow_udf(spark, _may_contain_secret, "boolean")(
        expr(TEXT_EXPR)
    )
    rows = docs.selectExpr(ROW_STRUCT_EXPR, "doc_id", "text").withColumn(
        "is_suspect", is_candidate
    )
    findings = (
        scan_results.filter("size(secrets) > 0")
        .select("row_key", "secrets")
        .dropDuplicates(["row_key"])
    )
    candidates = join_lookup(
        assign(rows.filter("is_suspect"), row_key=row_key()), findings, "row_key"
    )
    redacted_text = coalesce(
        make_arrow_udf(spark, redact, "string")(expr(TEXT_EXPR), "secrets"), "text"
    )
    redacted = candidates.withColumn("text", redacted_text).withColumn(
        "row", col("row").withField("text", col("text"))
    )
    return flatten_row_struct(rows.filter("NOT is_suspect")).union(
        flatten_row_struct(redacted)
    )


def _count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count owners and repositories per value in three stages, to avoid skew from values in millions of repositories."""
    repositories = candidates.select("value_hash", "owner", "repository").distinct()
    owners = aggregate(repositories, ["value_hash", "owner"], n_repositories="count(*)")
    return aggregate(
        owners,
        ["value_hash"],
        n_repositories="sum(n_repositories)",
        n_owners="count(*)",
    )


def _may_contain_secret(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, _PREFILTER_PATTERN)


def _scan(texts: pa.Array) -> pa.Array:
    mask = _may_contain_secret(texts).to_pylist()
    candidates = [
        _extract_candidates(text.as_py()) if should_scan else []
        for text, should_scan in zip(texts, mask)
    ]
    return pa.array(candidates, pa.list_(_ARROW_CANDIDATE_TYPE))


def _extract_candidates(text: str) -> list[tuple]:
    spans = []
    covered = bytearray(len(text))
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(match.lastindex)
            if end - start >= min_length:
                spans.append((start, end, match.start(), kind))
                covered[start:end] = b"\1" * (end - start)
    for match in _BARE_TOKEN_PATTERN.finditer(text):
        if not any(covered[match.start() : match.end()]) and _looks_random(match[0]):
            spans.append((*match.span(), match.start(), "bare"))
    spans.sort(key=lambda span: span[0])
    values = [text[start:end] for start, end, *_ in spans]
    return [
        (*span, hashlib.sha256(value.encode()).digest(), _looks_live(value))
        for span, value in zip(spans, values)
    ]


def _looks_random(value: str) -> bool:
    """Return whether letters and digits alternate more often than in typical identifiers, paths and numbers."""
    subtokens = _SUBTOKEN_PATTERN.findall(value)
    n_numeric = sum(subtoken.isdigit() for subtoken in subtokens)
    n_separators = len(value) - sum(map(len, subtokens))
    return (
        2 <= n_numeric < len(subtokens)
        and len(subtokens) - 2 * n_separators >= len(value) / 4
    )


def _looks_live(value: str) -> bool:
    """Return whether a value has at least 75% of the maximum hex entropy and is not a placeholder or lowercase word."""
    entropy = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    ) / len(value)
    is_word = value.isalpha() and value.islower()
    return (
        entropy >= 0.75 * math.log2(min(len(value), 16))
        and not is_word
        and not _PLACEHOLDER_PATTERN.search(value)
    )


def _iter_redacted_segments(
    text: str, secrets: list[dict], markers: Mapping[str, str]
) -> Iterator[str]:
    cursor = 0
    for secret in secrets:
        if secret["verdict"] in markers:
            if secret["start"] >= cursor:
                yield text[cursor : secret["start"]] + markers[secret["verdict"]]
            cursor = max(cursor, secret["end"])
    yield text[cursor:]
