"""Jobs that run each corpus operator on a folder of ``<table>.parquet`` and return compact, comparable reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from shelfwright.llm import bpe, chat, packing, token_files, toxicity
from shelfwright.llm.embedding_dedup import cluster_embeddings
from shelfwright.llm.host_quality import BASE_RULES, evaluate_document_quality
from shelfwright.llm.near_dedup import cluster_documents
from shelfwright.llm.secret_scan import scan_secrets
from shelfwright.llm.sharding import assign_shards
from shelfwright.llm.tokenizer import TOKEN_DTYPE, resolve_tokenizer_path
from shelfwright.toolkit.relational import aggregate
from shelfwright.toolkit.workspace import make_unique_path, get_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

TOXICITY_THRESHOLD = 0.7

_IS_HELD_OUT = "crc32(binary(string(doc_id))) % 3 <=> 1"
_N_TOKENS = f"length(ids) div {TOKEN_DTYPE.itemsize} AS n_tokens"

# The low 33 bits of this id hold the row index within the partition.
_IS_PARTITION_START = f"monotonically_increasing_id() % {1 << 33} = 0"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one Parquet table from a corpus folder."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning if needed for expensive per-row processing."""
    return repartition_for_parallelism(read_table(spark, data_dir, "documents"))


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file scan round-robin if it has too few row groups to use half the cores.

    A row group is read by a single task, regardless of how Spark splits the file. Tables with many files are
    neither probed nor shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if not 0 < len(df.inputFiles()) < n_cores / 2:
        return df
    n_nonempty_partitions = len(df.select().filter(_IS_PARTITION_START).collect())
    return df.repartition(n_cores) if n_nonempty_partitions < n_cores / 2 else df


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Expand conversations into examples, then hash the parsed turns and trainable text per conversation."""
    examples = chat.expand_prefixes(conversations).select(
        "conv_id",
        "n_turns",
        when(col("is_whole"), chat.parse_turns(col("text"))).alias("turns"),
        chat.extract_trainable_text().alias("trainable"),
        length("text").alias("n_chars"),
    )
    transcript = r"concat_ws('', transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')))"
    summaries = aggregate(
        examples,
        ["conv_id"],
        n_parsed="max(bigint(array_size(turns)))",
        turns_sha256=f"max(sha2({transcript}, 256)) FILTER (WHERE turns IS NOT NULL)",
        trained="concat_ws('', sort_array(collect_list(struct(n_turns, trainable))).trainable)",
        formatted_chars="sum(n_chars)",
        n_examples="count(*)",
    )
    loss_exprs = [
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
    ]
    return summaries.selectExpr(
        "conv_id",
        "n_parsed AS n_turns",
        "turns_sha256",
        *loss_exprs,
        "formatted_chars",
        "n_examples",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans and how many look live, are widely copied examples or are placeholders.

    A span covers the full pattern match, so the span of an assignment starts at the variable name.
    """

    def count_secrets_sql(field: str, value: str) -> str:
        return f"bigint(size(filter(secrets, secret -> secret.{field} = '{value}'))) AS n_{value}"

    def format_spans_sql(secrets: str) -> str:
        sorted_secrets = (
            f"array_sort({secrets}, (a, b) -> int(sign(a.match_start - b.match_start)))"
        )
        span = "concat_ws(':', secret.kind, secret.match_start, secret.end)"
        return f"concat_ws(',', transform({sorted_secrets}, secret -> {span}))"

    pattern_spans = format_spans_sql("filter(secrets, secret -> secret.kind <> 'bare')")
    return scan_secrets(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        *(count_secrets_sql("kind", kind) for kind in ("assign", "access", "hex")),
        f"sha2({pattern_spans}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
        *(
            count_secrets_sql("verdict", verdict)
            for verdict in ("live", "example", "placeholder")
        ),
    )


def shard_report(
    spark: SparkSession, data_dir: str, n_shards: int = 8, seed: int = 0
) -> DataFrame:
    """Report each document's size, checksum and position in the shuffled shards, which are balanced by row count."""
    return assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        n_shards,
        seed,
    ).selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 1L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "row_no",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, then hash its token ids and decoded text."""
    tokenizer_file = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    encoded = bpe.encode_texts(read_corpus(spark, data_dir), tokenizer_file)
    return bpe.decode_ids(encoded.select("doc_id", "ids"), tokenizer_file).selectExpr(
        "doc_id",
        _N_TOKENS,
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the documents as token files, by default to a scratch folder, then read back and summarize them."""
    folder = output_dir or make_unique_path(get_scratch_folder(spark), "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, folder, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id
    )
    return token_files.read_documents(spark, folder).selectExpr(
        "doc_id", "start", _N_TOKENS, "crc32(ids) AS ids_crc32"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, failed rules, and document-level and host-level filter results."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = f"{' OR '.join(BASE_RULES.values())} AS base_failed"
    reason_columns = [
        "concat_ws(',', failed_rules) AS failed_rules",
        "host",
        "host_rate",
        "host_rejected",
    ]
    evaluated = evaluate_document_quality(read_corpus(spark, data_dir))
    return evaluated.selectExpr(
        "doc_id", *metric_columns, base_failed, "kept", *reason_columns
    )


def build_packing_plan(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: int = 4096,
    end_id: int = 1,
) -> DataFrame:
    """Assign document chunks to packed sequences. Only checksums of the token ids are shuffled, not the ids."""
    chunks = packing.tokenize_and_chunk(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id, capacity
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def packing_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the plan for packing all documents into sequences of 4,096 tokens."""
    return build_packing_plan(read_corpus(spark, data_dir), tokenizer_dir)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's cluster and its number of near-duplicates with the same label."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train on the labelled documents, holding out a third for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT ({_IS_HELD_OUT})")
    return toxicity.train(read_corpus(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score, prediction, and whether it was held out from training."""
    scored = toxicity.score_documents(
        read_corpus(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}) AS predicted",
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lowest id among each document's exact and near duplicates, and whether the document is kept."""
    return cluster_documents(read_corpus(spark, data_dir)).drop("row_key")


FOLDER_JOBS = (
    quality_report,
    toxicity_scores,
    near_duplicate_classes,
    embedding_groups,
    secret_report,
    bpe_round_trip,
    packing_report,
    shard_report,
    token_file_round_trip,
)
