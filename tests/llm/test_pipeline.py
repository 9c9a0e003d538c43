import pytest

import corpus_pipeline
from shelfwright.llm import jobs
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_rows,
    prose,
    write_corpus,
)
from tests.llm.test_toxicity import LABELS, rude

# This credential is fake test data.
TEXT_WITH_SECRET = f"{prose(60, 44)} password=h3Gm8Ws5Yj0Fu7Qa2Ez9"

INJECTED_DOCS = [
    (40, "too short"),
    (41, rude(80, 41)),
    (42, prose(200, 42)),
    (43, prose(201, 42)),
    (44, TEXT_WITH_SECRET),
]
LABELLED_DOCS = [(n, (rude if n % 5 == 0 else prose)(100, n)) for n in range(100, 300)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n, _ in LABELLED_DOCS], LABELS
    )
    docs_df = documents(spark, [*INJECTED_DOCS, *LABELLED_DOCS, *make_edge_case_rows()])
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=docs_df, labels=labels_df
    )


def test_each_stage_filters_or_redacts_injected_documents(spark, folder, tmp_path):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    input_dtypes = docs_df.dtypes
    injected_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == input_dtypes
        injected_by_stage[name] = (
            docs_df.filter("doc_id BETWEEN 40 AND 44").sort("doc_id").collect()
        )
    remaining_ids = [
        [row.doc_id for row in rows] for rows in injected_by_stage.values()
    ]
    assert remaining_ids == [[41, 42, 43, 44], [42, 43, 44], [42, 44], [42, 44]]
    redacted = injected_by_stage["secret_scan"][-1]
    assert redacted.text.endswith(" password=[SECRET]") and redacted.n_chars == len(
        redacted.text
    )


def test_run_packs_cleaned_documents(spark, folder):
    packed_ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, folder)
        .filter("piece = 0")
        .sort("doc_id")
        .collect()
    ]
    assert packed_ids == [
        None,
        20,
        21,
        22,
        22,
        42,
        44,
        *(n for n, _ in LABELLED_DOCS if n % 5),
    ]


@pytest.mark.parametrize(
    "name, n_rows", list(zip(dict(corpus_pipeline.STAGES), [0, 3, 1, 3, 3]))
)
def test_each_stage_handles_all_null_rows(spark, folder, name, n_rows):
    nulls_df = spark.createDataFrame([(None,) * 5] * 3, DOCUMENTS_SCHEMA).selectExpr(
        "*", "NULL AS untyped"
    )
    assert (
        len(dict(corpus_pipeline.STAGES)[name](spark, nulls_df, folder).collect())
        == n_rows
    )


def test_repartitions_only_tables_with_few_row_groups(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    write_corpus(
        tmp_path,
        one=spark.range(1000, numPartitions=1),
        many=spark.range(1000, numPartitions=cores),
    )
    single_file_df, multi_file_df = (
        jobs.read_table(spark, str(tmp_path), name) for name in ("one", "many")
    )
    assert jobs.repartition_for_parallelism(multi_file_df) is multi_file_df
    rows = (
        jobs.repartition_for_parallelism(single_file_df)
        .selectExpr("id", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row.id for row in rows) == list(range(1000))
    assert len({row.task for row in rows}) == (cores if cores > 2 else 1)


def test_empty_tables(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path,
        documents=documents(spark, []),
        labels=spark.createDataFrame([], LABELS),
    )
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []
