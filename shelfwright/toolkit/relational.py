"""General-purpose DataFrame operations that tolerate key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit

_SUFFICIENT_SPLITS_PER_CORE = 8


def assign(rows: DataFrame, /, **exprs: str | Column) -> DataFrame:
    """Add or replace columns from SQL or ``Column`` expressions, all evaluated against the input row."""
    columns = {
        name: F.expr(expr) if isinstance(expr, str) else expr
        for name, expr in exprs.items()
    }
    return rows.withColumns(columns) if columns else rows


def aggregate(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute named SQL aggregates."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in measures.items())
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a ``lookup`` table with few rows per key.

    Spark broadcasts the lookup table if it is below the broadcast threshold. Otherwise adaptive query execution
    splits skewed partitions, unless the join shares its partitioning with an adjacent aggregation or join.
    Joining on ``greatest(key, key)``, a copy of the key that is opaque to the optimizer, prevents that sharing.
    """
    first_key, *other_keys = [join_keys] if isinstance(join_keys, str) else join_keys
    key_aliases = {name: f"_{name}_key" for name in (first_key, *other_keys)}
    conditions = [
        f"_lookup_key = greatest({key_aliases[first_key]}, {key_aliases[first_key]})"
    ]
    conditions += [f"{name} = {key_aliases[name]}" for name in other_keys]
    keyed = rows.selectExpr("*", f"greatest({first_key}, {first_key}) AS _lookup_key")
    joined = keyed.join(
        lookup.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop("_lookup_key", *key_aliases.values())


def first_by(rows: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the first row per key, ordered by the ``order_by`` columns with nulls first.

    Unlike a ranking window, this uses map-side aggregation, so a hot key shuffles only one row per task.
    """
    return _select_row_per_key("min", rows, keys, order_by)


def last_by(rows: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the last row per key, ordered by the ``order_by`` columns."""
    return _select_row_per_key("max", rows, keys, order_by)


def _select_row_per_key(
    agg_func: str, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    other_columns = [
        column for column in rows.columns if column not in (*keys, *order_by)
    ]
    selected = aggregate(
        rows, keys, _row=f"{agg_func}(struct({', '.join([*order_by, *other_columns])}))"
    )
    return selected.selectExpr(*keys, "_row.*")


def repartition_if_needed(
    scan: DataFrame, keys: Sequence[str], predicate: str | Column = "true"
) -> DataFrame:
    """Filter a file scan by ``predicate``, and repartition if the rows span too few splits to use half the cores.

    Use this before expensive per-row work. A large table has enough splits, so it is neither probed nor shuffled.
    """
    filtered = scan.filter(predicate)
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    n_splits = scan.selectExpr(*keys).rdd.getNumPartitions()
    if n_cores / 2 <= n_splits < n_cores * _SUFFICIENT_SPLITS_PER_CORE:
        n_splits = filtered.selectExpr("spark_partition_id()").distinct().count()
    return filtered.repartition(n_cores, *keys) if n_splits < n_cores / 2 else filtered


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(from_json(lit("{}"), schema).alias("row"))
        .selectExpr("row.*")
        .limit(0)
    )
