"""Two interpolated Kneser-Ney bigram models, one per class, that back off to shared counts.

With discount D, the model of class c is

    P_c(w | u) = max(n_c(u w) - D, 0) / n_c(u)  +  backoff_c(u) * P_c(w)
    P_c(w)     = max(k_c(w) - D, 0) / k_c       +  backoff_c * P(w)
    P(w)       = (number of distinct tokens before w in either class - D) / number of distinct bigrams

where n counts bigrams, k counts continuations, and each backoff weight is the probability mass left by the first
term. The first term is used only for n-grams whose document frequency differs significantly between the classes.
All other counts go entirely to the lower-order model, as in revised Kneser pruning (Siivola et al., 2007). Rare
n-grams thus get the same estimate in both models, so their noise cannot outweigh the few discriminative words.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.batches import flatten_values
from shelfwright.toolkit.relational import aggregate, assign
from shelfwright.toolkit.workspace import run_in_parallel, materialize

DISCOUNT = 0.75

# For classes 0 and 1: occurrences, documents with the bigram, and documents where its token first occurs in it.
_COUNT_COLUMNS = ("n_0", "n_1", "docs_0", "docs_1", "token_docs_0", "token_docs_1")

BIGRAM_COUNTS_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("bigram", *_COUNT_COLUMNS)
)

_BOUNDARY_TOKEN = bytes(4)
_TOKEN_MASK = 0xFFFFFFFF


class ClassModels(NamedTuple):
    """Parameters of both models. Lookup tables have one column per class and a final row for unknown keys."""

    tokens: np.ndarray
    token_probabilities: np.ndarray
    backoff_weights: np.ndarray
    bigrams: np.ndarray
    bigram_shares: np.ndarray


def count_bigrams(tokens: pa.Array, labels: np.ndarray) -> pa.RecordBatch:
    """Return ``BIGRAM_COUNTS_SCHEMA`` rows for a batch of documents, each a binary value of 32-bit tokens."""
    offsets, bigrams = _encode_bigrams(tokens)
    doc_indices = np.repeat(np.arange(len(labels)), np.diff(offsets))
    codes, unique_bigrams = pd.factorize(bigrams)
    bin_indices = labels[doc_indices] * len(unique_bigrams) + codes
    subsets = [
        slice(None),
        *(
            ~pd.Index(doc_indices << 32 | key).duplicated()
            for key in (codes, bigrams & _TOKEN_MASK)
        ),
    ]
    counts = np.concatenate(
        [
            np.bincount(bin_indices[subset], minlength=2 * len(unique_bigrams))
            for subset in subsets
        ]
    )
    return pa.record_batch(
        {
            "bigram": unique_bigrams,
            **dict(zip(_COUNT_COLUMNS, counts.reshape(len(_COUNT_COLUMNS), -1))),
        }
    )


def fit_class_models(
    counts: DataFrame, class_sizes: tuple[int, int], max_ngrams: int
) -> ClassModels:
    """Sum ``BIGRAM_COUNTS_SCHEMA`` rows and fit the models. ``class_sizes`` are token counts per class, both > 0.

    The Bayesian information criterion gives the odds that an n-gram is discriminative. A bigram keeps its first
    term if its log-odds are positive, and a token's first term is weighted by the corresponding probability. The
    models hold at most ``max_ngrams`` tokens and as many bigrams: discriminative ones first, then the most frequent.
    Only these are collected to the driver. All others contribute through the backoff terms.
    """
    class_1_fraction = class_sizes[1] / sum(class_sizes)
    log_odds_expr = _log_odds_sql("docs", class_1_fraction, sum(class_sizes))
    sum_aggs = {name: f"sum({name})" for name in _COUNT_COLUMNS}
    bigrams = assign(
        aggregate(counts, ["bigram"], **sum_aggs), token=f"bigram & {_TOKEN_MASK}"
    )
    # Collapse each token's non-discriminative bigrams into one row, so the full table is never materialized.
    pruned = assign(bigrams, bigram=f"if({log_odds_expr} > 0, bigram, NULL)")
    pruned = materialize(
        aggregate(pruned, ["token", "bigram"], n_contexts="count(*)", **sum_aggs)
    )

    continuation_aggs = {
        f"k_{c}": f"sum(if(bigram IS NULL, n_{c}, least(n_{c}, 1)))" for c in (0, 1)
    }
    tokens = materialize(
        aggregate(
            pruned,
            ["token"],
            n_contexts="sum(n_contexts)",
            **sum_aggs,
            **continuation_aggs,
        )
    )
    tokens = assign(
        tokens, evidence=_log_odds_sql("token_docs", class_1_fraction, sum(class_sizes))
    )
    discriminative_bigrams = assign(
        pruned.where("bigram IS NOT NULL"), evidence=log_odds_expr
    )
    model_tokens, model_bigrams, totals = run_in_parallel(
        counts.sparkSession,
        lambda: _collect_top_ngrams(
            tokens, max_ngrams, "token", "n_contexts", "k_0", "k_1"
        ),
        lambda: _collect_top_ngrams(discriminative_bigrams, max_ngrams, "bigram"),
        tokens.selectExpr("count(*)", "sum(n_contexts)", "sum(k_0)", "sum(k_1)").first,
    )
    return _build_smoothed_models(model_tokens, model_bigrams, *totals)


def make_log_likelihood_scorer(*tables: np.ndarray) -> Callable[[pa.Array], np.ndarray]:
    """Build a scorer from ``ClassModels`` fields that returns each document's mean token log-probability per class."""
    models = ClassModels(*tables)
    token_lookup = pd.Index(models.tokens)
    bigram_lookup = pd.Index(models.bigrams)

    def compute_log_likelihoods(documents: pa.Array) -> np.ndarray:
        offsets, keys = _encode_bigrams(documents)
        token_indices = token_lookup.get_indexer(keys & _TOKEN_MASK)
        backoff_probs = models.backoff_weights.take(
            np.roll(token_indices, 1), 0
        ) * models.token_probabilities.take(token_indices, 0)
        probabilities = (
            models.bigram_shares.take(bigram_lookup.get_indexer(keys), 0)
            + backoff_probs
        )
        return (
            np.add.reduceat(np.log(probabilities), offsets[:-1])
            / np.diff(offsets)[:, None]
        )

    return compute_log_likelihoods


def _encode_bigrams(documents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return document offsets and bigrams packed as ``previous << 32 | token``. Boundary tokens delimit documents."""
    offsets, tokens = flatten_values(
        pc.binary_join_element_wise(documents, _BOUNDARY_TOKEN, b""), "<u4"
    )
    tokens = tokens.astype(np.int64)
    return offsets, np.roll(tokens, 1) << 32 | tokens


def _log_odds_sql(column_prefix: str, class_1_fraction: float, n_tokens: int) -> str:
    """Build SQL for the log-odds that the split between two per-class counts differs from ``class_1_fraction``."""
    total = f"({column_prefix}_0 + {column_prefix}_1)"
    expected = (f"{total} * {1 - class_1_fraction}D", f"{total} * {class_1_fraction}D")
    terms = [
        f"{column_prefix}_{c} * ln(greatest({column_prefix}_{c}, 1) / ({expected[c]}))"
        for c in (0, 1)
    ]
    return f"({' + '.join(terms)} - {math.log(n_tokens) / 2}D)"


def _collect_top_ngrams(
    ngrams: DataFrame, limit: int, key: str, *columns: str
) -> pd.DataFrame:
    candidates = ngrams.select(key, "evidence", "n_0", "n_1", *columns)
    sort_keys = [F.expr(expr).desc() for expr in ("greatest(evidence, 0)", "n_0 + n_1")]
    return candidates.orderBy(*sort_keys, key).limit(limit).toArrow().to_pandas()


def _build_smoothed_models(
    tokens: pd.DataFrame,
    bigrams: pd.DataFrame,
    vocab_size: int,
    n_bigrams: int,
    *continuation_totals: int,
) -> ClassModels:
    shared_probs = (tokens["n_contexts"].to_numpy() - DISCOUNT) / n_bigrams
    # Split the remaining mass evenly among the tokens cut by the size limit and one entry for all unseen tokens.
    shared_probs = np.append(
        shared_probs, (1 - shared_probs.sum()) / (vocab_size - len(tokens) + 1)
    )
    evidence_weights = (1 + np.tanh(tokens[["evidence"]].to_numpy() / 2)) / 2
    per_class_probs = (
        evidence_weights
        * np.maximum(tokens[["k_0", "k_1"]].to_numpy() - DISCOUNT, 0)
        / continuation_totals
    )
    token_probabilities = (
        np.vstack([per_class_probs, [0, 0]])
        + (1 - per_class_probs.sum(axis=0)) * shared_probs[:, None]
    )

    context_indices = pd.Index(tokens["token"]).get_indexer(
        bigrams["bigram"].to_numpy() >> 32 & _TOKEN_MASK
    )
    bigrams = bigrams[context_indices >= 0]
    context_indices = context_indices[context_indices >= 0]
    discounted_probs = np.maximum(bigrams[["n_0", "n_1"]].to_numpy() - DISCOUNT, 0)
    discounted_probs /= np.maximum(
        tokens[["n_0", "n_1"]].to_numpy()[context_indices], 1
    )
    backoff_weights = np.ones_like(token_probabilities)
    np.subtract.at(backoff_weights, context_indices, discounted_probs)
    tables = (
        tokens["token"],
        token_probabilities,
        backoff_weights,
        bigrams["bigram"],
        np.vstack([discounted_probs, [0, 0]]),
    )
    return ClassModels(*map(np.ascontiguousarray, tables))
