"""Helpers for duplicate clusters. Exact duplicates share one node, so they never increase the size of the graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, monotonically_increasing_id

from shelfwright.toolkit.relational import aggregate, join_lookup
from shelfwright.toolkit.workspace import materialize


def build_distinct_nodes(df: DataFrame, *content_columns: str) -> DataFrame:
    """Deduplicate by ``digest`` into a numeric ``node``, ``first_id`` (min ``id``), ``n_rows`` and ``content_columns``."""
    content_aggs = {name: f"first({name})" for name in content_columns}
    nodes = aggregate(
        df, ["digest"], first_id="min(id)", n_rows="count(*)", **content_aggs
    )
    return materialize(nodes.withColumn("node", monotonically_increasing_id()))


def with_component_roots(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``root``, the node that identifies each node's connected component."""
    return nodes.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def with_component_representatives(
    nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Add ``leader``: the ``first_id`` and ``digest`` of the node with the lowest id in the same component."""
    with_roots = with_component_roots(nodes, components)
    representatives = aggregate(
        with_roots,
        ["root"],
        leader="min(struct(first_id IS NULL AS is_unnamed, first_id, digest))",
    )
    return join_lookup(with_roots, representatives, "root", "inner")
