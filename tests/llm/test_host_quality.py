import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfwright.llm import jobs
from shelfwright.llm.host_quality import (
    fit_prior,
    evaluate_document_quality,
    filter_by_quality,
)
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    write_corpus,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_expected_metrics(doc_id, text) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference(spark, tmp_path):
    fragments = ["a ", "a ", "a ", "b\n", "b\n", "\n", " \r\n", "#😀\x0b"]
    rows = [
        *make_edge_case_rows(),
        *(
            (100 + n, "".join(random.Random(n).choices(fragments, k=n)))
            for n in range(150)
        ),
    ]
    rows += [
        (30, "x " * 60_000),
        (31, "x " * 8),
        (32, "x " * 9),
        (33, f"{prose(20_000, 1)} {prose(9, 1)}"),
    ]
    report = jobs.quality_report(
        spark, write_corpus(tmp_path, documents=documents(spark, rows))
    ).collect()
    assert sort_rows(row[:7] for row in report) == sort_rows(
        compute_expected_metrics(*row) for row in rows
    )
    assert not any(row.base_failed and row.kept for row in report)


def test_rejects_low_quality_host_but_not_small_sample_host(spark):
    hosts = {f"good{n}.example": (40, 2 + n % 4) for n in range(40)}
    hosts |= {"https://www.Spam.example/a": (30, 27), "user@spam.example:80": (30, 27)}
    hosts |= {"tiny.example": (3, 2), None: (9, 8)}
    doc_specs = [
        (host, n < n_failing)
        for host, (n_docs, n_failing) in hosts.items()
        for n in range(n_docs)
    ]
    docs_df = documents(
        spark,
        [
            (n, prose(5 if fails else 40, n), host)
            for n, (host, fails) in enumerate(doc_specs)
        ],
    )
    results = evaluate_document_quality(docs_df).collect()
    assert {row.host for row in results if row.host_rejected} == {"spam.example"}
    assert all(
        row.kept == (not row.failed_rules and row.host != "spam.example")
        for row in results
    )

    accepted_ids = {row.doc_id for row in results if row.kept}
    expected = [row for row in docs_df.collect() if row.doc_id in accepted_ids]
    assert sort_rows(filter_by_quality(docs_df).collect()) == sort_rows(expected)


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 5000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 10, len(doc_counts)))
    hosts_df = spark.createDataFrame(
        zip(doc_counts.tolist(), failure_counts.tolist()),
        "n_docs bigint, n_failed bigint",
    )
    assert fit_prior(hosts_df) == pytest.approx((2, 10), rel=0.15)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None, None)], [(1, "", "a")], [(1, "", "a"), (2, prose(30, 1), "b")]],
)
def test_handles_too_few_hosts_to_fit_prior(spark, rows):
    results = evaluate_document_quality(documents(spark, rows)).sort("doc_id").collect()
    assert [row.kept for row in results] == [False, True][: len(rows)]


def test_retains_documents_labelled_high_quality(spark, data_dirs):
    report_df = jobs.quality_report(spark, data_dirs["sample"]).filter(
        "NOT base_failed"
    )
    high_quality_df = report_df.join(
        jobs.read_table(spark, data_dirs["sample"], "labels"), "doc_id"
    ).filter("quality = 1")
    assert high_quality_df.selectExpr("avg(int(kept))").first()[0] > 0.99
