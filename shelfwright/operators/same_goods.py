"""Entity resolution for duplicate products listed under different product codes."""

from pyspark.sql import DataFrame

from shelfwright.toolkit.components import connected_components
from shelfwright.toolkit.relational import aggregate, join_lookup

# Vendors use '0' for a missing barcode. Barcode keys have an empty maker, so they never collide with manufacturer keys.
_BARCODE_KEY = (
    "if(upc_code NOT IN ('', '0'), struct('' AS maker, upc_code AS number), NULL)"
)
_MFR_NUMBER_KEY = "if(mfr_name <> '' AND mfr_num <> '', struct(lower(mfr_name) AS maker, mfr_num AS number), NULL)"


def cluster_duplicate_products(products: DataFrame) -> DataFrame:
    """Group products into connected components linked by shared barcodes or manufacturer part numbers.

    Products that share an identifier are each linked to the one with the lowest id, so the edge count grows
    linearly rather than quadratically with the number of products.
    """
    identifiers = products.selectExpr(
        "product_id", f"inline(array_compact(array({_BARCODE_KEY}, {_MFR_NUMBER_KEY})))"
    )
    identifier_stats = aggregate(
        identifiers,
        ["maker", "number"],
        first_id="min(product_id)",
        n_products="count(*)",
    )
    edges = join_lookup(
        identifiers,
        identifier_stats.filter("n_products > 1"),
        ["maker", "number"],
        "inner",
    )
    components = connected_components(
        edges.selectExpr("product_id", "first_id")
    ).withColumnRenamed("node", "product_id")
    members = products.join(components, "product_id", "left").selectExpr(
        "product_id",
        "coalesce(root, product_id) AS group_id",
        "nullif(vendor_name, '') AS vendor_name",
    )
    group_stats = aggregate(
        members,
        ["group_id"],
        group_size="count(*)",
        n_vendors="count(DISTINCT vendor_name)",
    )
    return join_lookup(members, group_stats, "group_id", "inner").selectExpr(
        "product_id", "group_id", "group_size", "n_vendors"
    )
