"""Score toxicity by the log-likelihood ratio between language models of toxic and ordinary text."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

from shelfwright.llm.batches import make_arrow_udf, cache_per_worker, split_values
from shelfwright.llm.chunks import ChunkCache
from shelfwright.llm.hashing import tokenize_casefolded, mix64, hash_shingles
from shelfwright.llm.kneser_ney import (
    BIGRAM_COUNTS_SCHEMA,
    ClassModels,
    count_bigrams,
    fit_class_models,
    make_log_likelihood_scorer,
)
from shelfwright.llm.rows import TEXT_EXPR, ROW_STRUCT_EXPR, flatten_row_struct
from shelfwright.toolkit.relational import aggregate, assign
from shelfwright.toolkit.workspace import materialize

# Words are split into a stem of this many characters and a suffix, so that inflected forms share counts.
STEM_LENGTH = 5

_N_SIGNATURES = 4
_SIGNATURE_TOKENS = 8
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models (0 is ordinary, 1 is toxic) and the logistic calibration parameters for the score."""

    classes: ClassModels | None = None
    slope: float = 0.0
    intercept: float = 0.0


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_ngrams: int = 250_000,
) -> ToxicityModel:
    """Fit a model on the ``docs`` whose ``doc_id`` has a ``toxic`` label (0 or 1) in ``labels``.

    At most ``max_examples`` labelled ids are sampled by hash. The limit allows a broadcast join, so no text
    is shuffled. Near-duplicate examples are deduplicated; otherwise every word of a widely copied toxic text
    would look toxic. ``max_ngrams`` limits the model size.

    Null ids and labels are ignored, and an id with conflicting labels is toxic. Rows with the same id share its label.
    If either class has no examples, the model scores everything 0.5.
    """
    spark = docs.sparkSession
    get_tokenizer = cache_per_worker(spark, _create_tokenizer)
    doc_labels = aggregate(
        labels.select("doc_id", "toxic").dropna(),
        ["doc_id"],
        toxic="max(bigint(int(toxic) <> 0))",
    )
    sampled_labels = _sample_by_hash(doc_labels, "doc_id", max_examples)
    texts = docs.selectExpr("doc_id", f"{TEXT_EXPR} AS text")

    deduplicated = _deduplicate_examples(
        texts.join(broadcast(sampled_labels), "doc_id"), get_tokenizer
    )
    class_sizes = deduplicated.selectExpr(
        *(f"sum(n_tokens) FILTER (WHERE toxic = {c})" for c in (0, 1))
    ).first()
    if not all(class_sizes):
        return ToxicityModel()
    examples = texts.join(broadcast(deduplicated), "doc_id").select("text", "toxic")

    def count_partition_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            count_bigrams(get_tokenizer()(batch["text"]), batch["toxic"].to_numpy())
            for batch in batches
        )

    models = fit_class_models(
        examples.mapInArrow(count_partition_bigrams, BIGRAM_COUNTS_SCHEMA),
        class_sizes,
        max_ngrams,
    )
    scored = examples.select(
        "toxic", _create_log_likelihood_udf(spark, models)("text").alias("mean")
    )
    ratios = _sample_by_hash(
        scored.selectExpr("mean.toxic - mean.ordinary AS ratio", "toxic"),
        "ratio",
        max_examples,
    )
    # Sort so that floating-point rounding in the fit does not depend on partitioning.
    ratios = ratios.toArrow().sort_by([("ratio", "ascending"), ("toxic", "ascending")])
    return ToxicityModel(
        models, *_calibrate(ratios["ratio"].to_numpy(), ratios["toxic"].to_numpy())
    )


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score`` and the per-token ``toxic_log_likelihood`` and ``ordinary_log_likelihood``.

    The score ranges from 0 to 1 and increases with the log-likelihood ratio. It depends only on the full ``text``,
    so identical texts get the same score. A null or empty text is scored on its end-of-sequence token alone. All rows
    and other columns are preserved, without a shuffle.
    """
    log_likelihoods = expr("CAST(NULL AS struct<ordinary: double, toxic: double>)")
    if model.classes:
        log_likelihoods = _create_log_likelihood_udf(docs.sparkSession, model.classes)(
            expr(TEXT_EXPR)
        )
    log_odds = (
        f"{model.slope}D * coalesce(mean.toxic - mean.ordinary, 0) + {model.intercept}D"
    )
    outputs = {
        "toxic_log_likelihood": "mean.toxic",
        "ordinary_log_likelihood": "mean.ordinary",
        "score": f"1 / (1 + exp(-({log_odds})))",
    }
    return flatten_row_struct(
        assign(
            docs.select(expr(ROW_STRUCT_EXPR), log_likelihoods.alias("mean")), **outputs
        ),
        *outputs,
    )


def _sample_by_hash(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by a hash of ``key``. Pre-filtering sends only about that many to the limit task."""
    df = materialize(df)
    n_rows = df.count()
    if n_rows <= limit:
        return df
    bucket = pmod(xxhash64(key), lit(n_rows))
    return materialize(
        df.filter(bucket < limit).orderBy(bucket, *df.columns).limit(limit)
    )


def _create_tokenizer() -> ChunkCache:
    def hash_tokens(chunk: str) -> Iterator[bytes]:
        for word in tokenize_casefolded(chunk):
            yield xxhash.xxh32_digest(word[:STEM_LENGTH].encode())
            if len(word) > STEM_LENGTH:
                yield xxhash.xxh32_digest(word[STEM_LENGTH:].encode(), seed=1)

    return ChunkCache(lambda chunks: [b"".join(hash_tokens(chunk)) for chunk in chunks])


def _create_log_likelihood_udf(
    spark: SparkSession, models: ClassModels
) -> Callable[..., Column]:
    get_worker_state = cache_per_worker(
        spark,
        lambda *tables: (_create_tokenizer(), make_log_likelihood_scorer(*tables)),
        *models,
    )

    def score_texts(texts: pa.Array) -> pa.Array:
        tokenize, score_tokens = get_worker_state()
        return pa.StructArray.from_arrays(
            list(score_tokens(tokenize(texts)).T), ["ordinary", "toxic"]
        )

    return make_arrow_udf(spark, score_texts, "ordinary double, toxic double")


def _deduplicate_examples(
    examples: DataFrame, get_tokenizer: Callable[[], ChunkCache]
) -> DataFrame:
    """Return ``doc_id``, ``toxic`` and ``n_tokens`` for examples that share no MinHash with a lower id in their class."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        documents = split_values(get_tokenizer()(texts), "<u4")
        salts = np.arange(_N_SIGNATURES, dtype=np.uint64)[:, None]
        shingle_hashes = (
            mix64(hash_shingles(tokens, _SIGNATURE_TOKENS) + salts)
            for tokens in documents
        )
        signatures = pa.array(
            [
                hashes.min(axis=1, initial=2**64 - 1).view(np.int64)
                for hashes in shingle_hashes
            ]
        )
        token_counts = pa.array([len(tokens) + 1 for tokens in documents])
        return pa.StructArray.from_arrays(
            [token_counts, signatures], ["n_tokens", "signatures"]
        )

    minhash_udf = make_arrow_udf(
        examples.sparkSession,
        compute_signatures,
        "n_tokens bigint, signatures array<bigint>",
    )
    minhashes = examples.withColumn("description", minhash_udf("text")).selectExpr(
        "doc_id",
        "toxic",
        "description.n_tokens",
        "posexplode(description.signatures) AS (salt, signature)",
    )
    bucket_keys = ["toxic", "salt", "signature"]
    first_per_bucket = aggregate(
        minhashes,
        bucket_keys,
        n_tokens="min_by(n_tokens, doc_id)",
        doc_id="min(doc_id)",
    )
    bucket_counts = aggregate(
        first_per_bucket,
        ["doc_id", "toxic"],
        n_tokens="max(n_tokens)",
        n_owned="count(*)",
    )
    return materialize(
        bucket_counts.filter(f"n_owned >= {_N_SIGNATURES}").drop("n_owned")
    )


def _calibrate(ratios: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept by Platt scaling, with balanced class weights."""
    class_counts = np.bincount(labels, minlength=2)[labels]
    targets = (labels * class_counts + 1) / (class_counts + 2)
    features = np.stack([ratios, np.ones(len(ratios))], axis=1)
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        scores = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = features.T * (scores * (1 - scores) / class_counts) @ features
        coefs -= np.linalg.lstsq(
            hessian, features.T @ ((scores - targets) / class_counts)
        )[0]
    return max(float(coefs[0]), 0.0), float(coefs[1]) if coefs[0] > 0 else 0.0
