"""Small synthetic corpora for tests."""

import itertools
import random

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' output or internal columns.
CONFLICTING_COLUMNS = (
    "row id node digest tie position _range ids start score kept host shard slot lane room offset owner mean "
    "row_key serial secrets bucket toxic n_words _words _text at space a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a  ",
    "\n\nWord  word\u00a0 x \u2003y\t\r\n",
    "İstanbul ΑΣ J\u030c e\u0301, \u0301a",
    "it's 'll x.'s,'d",
    "😀 🧑\u200d🚀. 日本語のテキスト。",
    "a  <|endoftext|> b<|startoftext|>. <|ENDOFTEXT|>",
    "\x00\x1c\x85 12345,678",
    "a" * 5000,
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
_VOCABULARY = [
    "".join(parts)
    for n in (1, 2, 3)
    for parts in itertools.product(_SYLLABLES, repeat=n)
]
_CUMULATIVE_WEIGHTS = list(
    itertools.accumulate(1 / (rank + 10) for rank in range(len(_VOCABULARY)))
)


def words(n_words: int, seed: int) -> list[str]:
    return random.Random(seed).choices(
        _VOCABULARY, cum_weights=_CUMULATIVE_WEIGHTS, k=n_words
    )


def prose(n_words: int, seed: int) -> str:
    return " ".join(words(n_words, seed))


def make_edge_case_rows() -> list[tuple]:
    """Build rows with edge-case texts, a very long text, null ids, a duplicate row and two texts sharing an id."""
    rows = [*enumerate(EDGE_CASE_TEXTS), (20, prose(40_000, 1))]
    rows += [(None, prose(30, 2)), (None, None), (21, prose(30, 3)), (21, prose(30, 3))]
    return [*rows, (22, prose(30, 4)), (22, prose(30, 5))]


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS),
        "map('a', 1) AS tags",
    )


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) rows, adding columns with conflicting names."""
    full_rows = [
        (doc_id, text, "en", *(source or ["site"]), text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return with_conflicting_columns(
        spark.createDataFrame(
            spark.sparkContext.parallelize(full_rows, 3), DOCUMENTS_SCHEMA
        )
    )


def write_corpus(folder, **tables) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def find_connected_components(node_ids, edges) -> dict:
    """Map each node to the minimum id in its component, using label propagation."""
    labels = {node_id: node_id for node_id in node_ids}
    while unresolved_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unresolved_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
