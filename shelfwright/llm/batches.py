"""Helpers for running NumPy code on Arrow batches of bounded size."""

from collections.abc import Callable
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

Built = TypeVar("Built")

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about 4 MB, unless the session already sets a limit.

    The operators need roughly 20 times the batch size in working memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES))


def make_arrow_udf(
    spark: SparkSession, function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a Spark UDF.

    The UDF is marked nondeterministic only to stop the optimizer from inlining it into every use of its result.
    """
    limit_arrow_batch_size(spark)
    return arrow_udf(
        lambda *arrays: function(*arrays), result_type
    ).asNondeterministic()


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Return a getter for use in tasks that lazily computes ``factory(*args)`` once per Python worker.

    The arguments must be plain data of bounded size. They are broadcast, so executors need no local files.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def flatten_values(
    values: pa.Array, dtype: Any = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten non-null strings or binaries to ``(offsets, items)``: value i is ``items[offsets[i]:offsets[i + 1]]``."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    items = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return (offsets - offsets[0]) // items.itemsize, items


def split_values(values: pa.Array, dtype: Any) -> list[np.ndarray]:
    """Return each binary value as a NumPy array of ``dtype``."""
    offsets, items = flatten_values(values, dtype)
    return [
        items[start:stop]
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist())
    ]


def to_binary_array(offsets: np.ndarray, items: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from offsets and items. This is the inverse of ``flatten_values``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: Any) -> np.ndarray:
    """Return the start offsets of consecutive segments with these lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
