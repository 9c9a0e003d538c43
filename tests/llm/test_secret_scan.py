import hashlib
import random
import re

from shelfwright.llm import jobs
from shelfwright.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    write_corpus,
)

# All credentials in this module are fake test data.
SHARED_SECRET = "q7Zp2Lx9Vb4Nc8Rt1Kd6"
UNIQUE_SECRET = "h3Gm8Ws5Yj0Fu7Qa2Ez9"
FRAGMENTS = [
    "PassWord",
    "token",
    "api_key",
    "ſecret",
    "to\u212aen",
    " ",
    "=",
    ":",
    '"',
    "'",
]
FRAGMENTS += ["AKIA", "B2" * 4, "9f" * 8, "😀", "\n"]

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def compute_expected_scan(doc_id, text) -> tuple:
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_report_matches_reference_scan(spark, tmp_path):
    rows = [
        (100 + seed, "".join(random.Random(seed).choices(FRAGMENTS, k=60)))
        for seed in range(300)
    ]
    rows += [
        *make_edge_case_rows(),
        rows[0],
        (None, rows[1][1]),
        (30, f"{prose(30_000, 1)} passwd: {UNIQUE_SECRET}"),
    ]
    report = jobs.secret_report(
        spark, write_corpus(tmp_path, documents=documents(spark, rows))
    ).collect()
    assert sort_rows(row[:5] for row in report) == sort_rows(
        compute_expected_scan(*row) for row in rows
    )
    assert all(
        sum(row[column] for row in report) > 10
        for column in ("n_assign", "n_access", "n_hex")
    )


def test_reported_spans_are_full_matches_sorted_by_start_offset(spark, tmp_path):
    expected = {
        f"😀 Token = '{'9f' * 16}'": "assign:2:43,hex:11:43",
        f"AKIA{'B2' * 6}TOKEN=changeme": "access:0:21,assign:16:30",
        f"{'9f' * 16}api_key:changeme": "hex:0:33,assign:32:48",
        "password = short": "",
    }
    docs_df = documents(spark, list(enumerate(expected)))
    report = (
        jobs.secret_report(spark, write_corpus(tmp_path, documents=docs_df))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.spans for row in report] == list(expected.values())
    assert all(
        row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        for row in report
    )


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    rows = [(n, f"token={SHARED_SECRET}", f"owner{n}/docs") for n in range(5)]
    rows += [
        (10 + n, f"token={UNIQUE_SECRET}", f"acme/service{n}") for n in range(6)
    ] * 2
    rows += [
        (20, f"{SHARED_SECRET} or {UNIQUE_SECRET}", "acme/wiki"),
        (21, "password = changeme123", None),
    ]
    rows += [
        (
            22,
            "see docs/2024/03/release-notes_v2 and getUserAccountById2 or 4041894974608795",
            "acme/wiki",
        )
    ]
    findings = {
        row.doc_id: [
            (secret.kind, secret.n_repositories, secret.n_owners, secret.verdict)
            for secret in row.secrets
        ]
        for row in scan_secrets(documents(spark, rows)).collect()
    }
    assert findings[0] == [("assign", 6, 6, "example")]
    assert findings[10] == [("assign", 7, 1, "live")]
    assert findings[20] == [("bare", 7, 1, "live")]
    assert findings[21] == [("assign", 1, 1, "placeholder")]
    assert findings[22] == []


def test_redaction_changes_only_the_secrets(spark):
    overlapping = "😀 token='9f3b7c1d5e8a2064b9d1f7c3a5e80246' end"
    rows = [
        (1, overlapping),
        (1, overlapping),
        (1, "same id"),
        (None, f"a {UNIQUE_SECRET}"),
        (2, None),
        (3, ""),
    ]
    docs_df = documents(spark, rows)
    redacted_df = redact_secrets(docs_df, scan_secrets(docs_df))
    expected = [(1, "😀 token='[SECRET]' end")] * 2 + [
        (1, "same id"),
        (None, "a [SECRET]"),
        (2, None),
        (3, ""),
    ]
    assert sort_rows(redacted_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )
    assert sort_rows(redacted_df.drop("text").collect()) == sort_rows(
        docs_df.drop("text").collect()
    )


def test_redaction_skips_verdicts_without_a_replacement(spark):
    docs_df = documents(spark, [(1, f"secret=xxxxxxxx secret={UNIQUE_SECRET}")])
    assert (
        redact_secrets(docs_df, scan_secrets(docs_df), {"live": "*"}).first().text
        == "secret=xxxxxxxx secret=*"
    )


def test_empty_table(spark):
    docs_df = documents(spark, [])
    assert redact_secrets(docs_df, scan_secrets(docs_df)).collect() == []
