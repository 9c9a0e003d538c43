"""Document-level and host-level quality filtering in pure Spark SQL.

A host that mostly serves low-quality documents is rejected entirely. The raw failure rate could reject a host for
a single bad page, so the rate is first shrunk towards the mean of all hosts, using a beta prior fitted to them.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, when

from shelfwright.llm.rows import TEXT_EXPR, ROW_STRUCT_EXPR, flatten_row_struct
from shelfwright.toolkit.relational import aggregate, assign, join_lookup
from shelfwright.toolkit.workspace import materialize

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

BASE_RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
}

RULES = {
    **BASE_RULES,
    "symbols": "4 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}

_WORD = r"r'[^\x20\x09-\x0D]+'"
_SYMBOL = "'[#*$%&|<>]'"
_REPEAT_WINDOW_SIZE = 8

# The prior's weight, in documents, is clamped between 1 and this value.
_MAX_PRIOR_WEIGHT = 1000


class BetaPrior(NamedTuple):
    """Beta prior on a host's failure rate, expressed as document pseudo-counts."""

    failures: float
    passes: float


def evaluate_document_quality(
    docs: DataFrame,
    host: str = "source",
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``host``, ``QUALITY_METRICS``, ``failed_rules``, host-level results and ``kept``.

    ``host`` is a SQL expression for a URL or host name, and ``rules`` are SQL predicates on the metrics. A host is
    rejected if ``host_rate``, the smoothed fraction of its documents that fail a rule, exceeds ``max_failure_rate``.
    A document is kept unless it fails a rule or ``host_rejected`` is true.

    Null or empty text has no words. Long texts are processed without truncation, in O(n log n). A document without
    a host has a null ``host_rate`` and is evaluated on the rules alone. Every row is counted and returned regardless
    of its id, including duplicates. Other columns are ignored, and empty input produces an empty result.
    """
    return _with_quality_flags(docs, "doc_id", host, rules, max_failure_rate)


def filter_by_quality(
    docs: DataFrame,
    host: str = "source",
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return the rows that ``evaluate_document_quality`` marks as kept, with all their columns unchanged."""
    return flatten_row_struct(
        _with_quality_flags(
            docs, ROW_STRUCT_EXPR, host, rules, max_failure_rate
        ).filter("kept")
    )


def _with_quality_flags(
    docs: DataFrame,
    passthrough_expr: str,
    host: str,
    rules: Mapping[str, str],
    max_failure_rate: float,
) -> DataFrame:
    texts = docs.selectExpr(passthrough_expr, f"{extract_domain(host)} AS host", "text")
    failed_rules = array_compact(
        array(*(when(expr(condition), name) for name, condition in rules.items()))
    )
    doc_metrics = materialize(
        texts.selectExpr("*", _quality_metrics_sql())
        .drop("text")
        .withColumn("failed_rules", failed_rules)
    )
    host_results = evaluate_host_quality(doc_metrics, max_failure_rate).select(
        "host", "host_rate", "host_rejected"
    )
    return assign(
        join_lookup(doc_metrics, host_results, "host"),
        host_rejected="host_rejected IS TRUE",
        kept="size(failed_rules) = 0 AND host_rejected IS NOT TRUE",
    )


def evaluate_host_quality(doc_metrics: DataFrame, max_failure_rate: float) -> DataFrame:
    """Return ``n_docs``, ``n_failed``, the posterior mean ``host_rate`` and ``host_rejected`` for each ``host``."""
    docs_with_host = doc_metrics.filter("host IS NOT NULL")
    host_counts = materialize(
        aggregate(
            docs_with_host,
            ["host"],
            n_docs="count(*)",
            n_failed="count_if(size(failed_rules) > 0)",
        )
    )
    prior = fit_prior(host_counts)
    host_rates = host_counts.withColumn(
        "host_rate", (col("n_failed") + prior.failures) / (col("n_docs") + sum(prior))
    )
    return host_rates.withColumn("host_rejected", col("host_rate") > max_failure_rate)


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta distribution to the hosts' true failure rates by the method of moments.

    Hosts are weighted equally regardless of size. The variance is corrected for the sampling noise of small hosts.
    """
    rate_expr = "n_failed / n_docs"
    mean, variance, mean_inverse_size = host_counts.selectExpr(
        f"avg({rate_expr})", f"var_samp({rate_expr})", "avg(1 / n_docs)"
    ).first()
    weight = _MAX_PRIOR_WEIGHT
    if variance and mean_inverse_size < 1:
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
            1 - mean_inverse_size
        )
        if correlation > 0:
            weight = min(max(1 / correlation - 1, 1), _MAX_PRIOR_WEIGHT)
    return BetaPrior((mean or 0.0) * weight, (1 - (mean or 0.0)) * weight)


def extract_domain(url_expr: str) -> str:
    """Build SQL for the lowercase host of a URL or host name, without ``www.``, user or port. Null if there is none."""
    pattern = (
        r"r'^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)'"
    )
    return f"nullif(regexp_extract(lower(trim({url_expr})), {pattern}, 1), '')"


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once as ``name`` in ``body``. A column would be recomputed wherever inlined."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _quality_metrics_sql() -> str:
    """Build SQL that expands to the ``QUALITY_METRICS`` columns."""
    metric_exprs = {
        "n_words": "size(_words)",
        "word_chars": "length(concat_ws('', _words))",
        "n_symbols": f"regexp_count(_text, {_SYMBOL})",
        "n_lines": "size(_lines)",
        "n_dup_lines": "size(_lines) - size(array_distinct(_lines))",
        "n_repeat_words": _count_words_in_repeated_windows("_words"),
    }
    body = f"struct({', '.join(f'bigint({metric_exprs[name]}) AS {name}' for name in QUALITY_METRICS)})"
    body = _let(
        "_lines", rf"filter(split(_text, '\n'), line -> line RLIKE {_WORD})", body
    )
    body = _let("_words", f"regexp_extract_all(_text, {_WORD}, 0)", body)
    return f"inline(array({_let('_text', TEXT_EXPR, body)}))"


def _count_words_in_repeated_windows(words: str) -> str:
    """Build SQL that counts the words covered by sliding windows that occur more than once.

    Most texts have no repeats, so the expression short-circuits when all window hashes are distinct. Otherwise the
    windows themselves are sorted to make duplicates adjacent. Each repeated window counts its words only up to the
    start of the next, to avoid double-counting overlaps.
    """
    starts = f"sequence(0, size({words}) - {_REPEAT_WINDOW_SIZE})"
    window = ", ".join(
        f"{words}[at + {offset}]" for offset in range(_REPEAT_WINDOW_SIZE)
    )
    n_hashes = f"size(array_distinct(transform({starts}, at -> xxhash64({window}))))"
    windows = f"sort_array(transform({starts}, at -> named_struct('words', concat_ws(' ', {window}), 'at', at)))"
    is_duplicate = "(one, i) -> one.words = get(_windows, i - 1).words OR one.words = get(_windows, i + 1).words"
    repeated_starts = _let(
        "_windows",
        windows,
        f"sort_array(transform(filter(_windows, {is_duplicate}), one -> one.at))",
    )
    span_lengths = f"transform(_repeated, (at, i) -> least({_REPEAT_WINDOW_SIZE}, get(_repeated, i + 1) - at))"
    n_covered_words = _let(
        "_repeated",
        repeated_starts,
        f"aggregate({span_lengths}, 0, (total, share) -> total + share)",
    )
    return (
        f"CASE WHEN size({words}) <= {_REPEAT_WINDOW_SIZE} THEN 0 WHEN {n_hashes} > size({words}) - {_REPEAT_WINDOW_SIZE} THEN 0 "
        f"ELSE {n_covered_words} END"
    )
