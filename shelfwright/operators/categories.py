"""The shop's category hierarchy and per-category rollups."""

from pyspark.sql import DataFrame

from shelfwright.functions.shop import IS_SALEABLE
from shelfwright.operators.options import OPTION_KEY
from shelfwright.operators.quality import approx_distinct
from shelfwright.toolkit.relational import aggregate, join_lookup
from shelfwright.toolkit.workspace import materialize

# Path length grows 16x between convergence checks, so most trees need only one pass.
_DOUBLINGS_PER_PASS = 4


def build_category_closure(categories: DataFrame) -> DataFrame:
    """Build the closure table (``member_id``, ``category_id``, ``distance``) of each category and its ancestors.

    Each category is also paired with itself. Pointer doubling repeatedly appends the next ancestor's path, so
    the number of joins is logarithmic in the tree depth. A path ends at an unknown parent or a cycle.
    """
    paths = categories.selectExpr(
        "category_id", "array(category_id) AS path", "parent_id AS next_id"
    )
    while True:
        for _ in range(_DOUBLINGS_PER_PASS):
            ancestor_paths = paths.selectExpr(
                "category_id AS next_id", "path AS path_above", "next_id AS next_above"
            )
            paths = paths.join(ancestor_paths, "next_id", "left").selectExpr(
                "category_id",
                "array_union(path, coalesce(path_above, array())) AS path",
                "next_above AS next_id",
            )
        paths = materialize(paths)
        if paths.filter("NOT array_contains(path, next_id)").isEmpty():
            return paths.selectExpr(
                "category_id AS member_id",
                "posexplode(path) AS (distance, category_id)",
            )


def join_category_ancestors(products: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Return one row per product, assigned category and ancestor, including the assigned category itself."""
    assignments = products.selectExpr(
        "product_id", "explode(category_ids) AS member_id"
    )
    return join_lookup(assignments, ancestors, "member_id", "inner")


def products_by_category(products: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Return one row per category and product in its subtree, with the minimum distance between them."""
    return aggregate(
        join_category_ancestors(products, ancestors),
        ["category_id", "product_id"],
        distance="min(distance)",
    )


def categories_by_product(products: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Collect each categorized product's ``categories``, including ancestors. The tree size bounds the array length."""
    return aggregate(
        join_category_ancestors(products, ancestors),
        ["product_id"],
        categories="collect_set(category_id)",
    )


def count_facets(
    products: DataFrame, options: DataFrame, ancestors: DataFrame
) -> DataFrame:
    """Count saleable products per category and attribute value, along with the category total."""
    product_categories = categories_by_product(products.filter(IS_SALEABLE), ancestors)
    product_options = join_lookup(
        options.selectExpr(*OPTION_KEY).distinct(),
        product_categories,
        "product_id",
        "inner",
    )
    facets = aggregate(
        product_options.selectExpr(
            "explode(categories) AS category_id", "attribute_name", "value_name"
        ),
        ["category_id", "attribute_name", "value_name"],
        n_products="count(*)",
    )
    members = product_categories.selectExpr("explode(categories) AS category_id")
    return join_lookup(
        facets,
        aggregate(members, ["category_id"], n_in_category="count(*)"),
        "category_id",
        "inner",
    )


def estimate_category_reach(
    requests: DataFrame, products: DataFrame, ancestors: DataFrame
) -> DataFrame:
    """Count product page views and approximate distinct visitors for each category's subtree."""
    views = requests.filter("kind = 'product' AND visitor_id IS NOT NULL")
    distinct_views = views.selectExpr(
        "request_id", "visitor_id", "product_id"
    ).distinct()
    categorized_views = join_lookup(
        distinct_views,
        categories_by_product(products, ancestors),
        "product_id",
        "inner",
    )
    return aggregate(
        categorized_views.selectExpr(
            "explode(categories) AS category_id", "visitor_id"
        ),
        ["category_id"],
        n_requests="count(*)",
        approx_visitors=approx_distinct("visitor_id"),
    )
