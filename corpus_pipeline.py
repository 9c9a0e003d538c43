"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Its result is
materialized as Parquet under ``spark.checkpoint.dir`` and read back to avoid recomputation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from shelfwright.llm import host_quality, jobs, near_dedup, secret_scan, toxicity
from shelfwright.llm.rows import ROW_STRUCT_EXPR, flatten_row_struct
from shelfwright.toolkit.workspace import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) or come from a rejected host."""
    return host_quality.filter_by_quality(jobs.repartition_for_parallelism(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Keep all rows if there are no labels."""
    scored = toxicity.score_documents(
        docs.selectExpr(ROW_STRUCT_EXPR, "text"),
        jobs.train_toxicity_model(spark, sf_dir),
    )
    return flatten_row_struct(scored.filter(col("score") < jobs.TOXICITY_THRESHOLD))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated rows, exact duplicates and near-duplicates, keeping the lowest-id row in each cluster."""
    return near_dedup.drop_near_duplicates(docs, near_dedup.cluster_documents(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with the placeholder for its classification and update ``n_chars``. No rows are dropped."""
    redacted = secret_scan.redact_secrets(
        docs.selectExpr(ROW_STRUCT_EXPR, "doc_id", "text"),
        secret_scan.scan_secrets(docs),
    )
    n_chars = expr("if(text <=> row.text, row.n_chars, length(text))")
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return flatten_row_struct(redacted.withColumn("row", updated_row))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a sequence and offset to each document chunk. Null or empty text counts as a single EOS token."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Every stage except the last preserves extra columns, regardless of their names. Rows with null or duplicate
    ids are processed normally, and an empty table produces an empty plan.
    """
    df = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df
