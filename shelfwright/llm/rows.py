"""Column conventions that the corpus operators share."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

TEXT_EXPR = "coalesce(make_valid_utf8(text), '')"
"""A document's text as every operator reads it: null is empty, and broken UTF-8 becomes U+FFFD."""

ROW_STRUCT_EXPR = "struct(*) AS row"
"""Wraps the caller's columns, so that none of them can clash with an operator's own."""

ROW_HASH_EXPR = "xxhash64(string(row))"
"""Breaks ties between wrapped rows. It goes through text because maps cannot be hashed."""


def digest(value: str) -> str:
    """SQL for 16 bytes that identify a string or binary value."""
    return f"unhex(left(sha2({value}, 256), 32))"


def row_key(doc_id: str = "doc_id", text_digest: str = digest(TEXT_EXPR)) -> str:
    """SQL for a join key that tells documents apart even if their ids are null or repeat."""
    return f"concat({text_digest}, binary(coalesce(string({doc_id}), '')))"


def flatten_row_struct(wrapped: DataFrame, *results: str) -> DataFrame:
    """The columns inside ``row``, followed by ``results``, which replace any of the same name."""
    names = [
        name
        for name in wrapped.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return wrapped.select(*(col("row")[name].alias(name) for name in names), *results)
