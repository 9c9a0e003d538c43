"""Assign ids and row numbers without shuffling all rows into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfwright.toolkit.relational import aggregate, assign
from shelfwright.toolkit.workspace import materialize

_ID_BUCKETS = 65536


def with_new_ids(
    df: DataFrame, id_column: str, key_columns: Sequence[str], last_id: int
) -> DataFrame:
    """Assign each row a surrogate id greater than ``last_id``. ``key_columns`` must uniquely identify the row.

    Keys are hashed into buckets, and each bucket assigns ids in key order, stepping by the bucket count. Ids have
    gaps, but they are deterministic for a given set of keys, so task retries and job reruns assign the same ones.
    """
    keys_sql = ", ".join(key_columns)
    bucketed = df.selectExpr("*", f"pmod(xxhash64({keys_sql}), {_ID_BUCKETS}) AS _lane")
    index_in_bucket = (
        f"(row_number() OVER (PARTITION BY _lane ORDER BY {keys_sql}) - 1L)"
    )
    return assign(
        bucketed,
        **{id_column: f"{last_id}L + 1 + _lane + {index_in_bucket} * {_ID_BUCKETS}"},
    ).drop("_lane")


def with_positions(df: DataFrame, *order_by: str) -> DataFrame:
    """Add ``position``, a zero-based global row number in ascending order of the ``order_by`` columns.

    Rows are range-partitioned, then sorted and numbered within each partition. Each partition is offset by the
    row count of the preceding ones. Only one summary row per partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = sorted(
        aggregate(
            numbered, ["_range"], n_rows="count(*)", first_serial="min(_serial)"
        ).collect()
    )
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 1)
    n_preceding_rows = 0
    for partition_id, n_rows, first_serial in partition_stats:
        offsets[partition_id] = n_preceding_rows - first_serial
        n_preceding_rows += n_rows
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return numbered.selectExpr(*df.columns, f"_serial + {offset_sql} AS position")
