"""Batch jobs that compute search and browse results for all logged searches and all categories."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.functions.shop import IS_SALEABLE
from shelfwright.operators.categories import (
    build_category_closure,
    count_facets,
    products_by_category,
    estimate_category_reach,
)
from shelfwright.operators.phrases import count_hits
from shelfwright.operators.search import (
    PAGE_SIZE,
    execute_searches,
    deduplicate_searches,
    get_first_pages,
)
from shelfwright.sources.catalog import Catalog


def shop_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products matching each distinct logged search, filtered by phrase, category and facets."""
    catalog = Catalog.open(spark, data_dir)
    return execute_searches(
        deduplicate_searches(catalog["shop_requests"]),
        *_load_search_tables(catalog),
        ["name", "list_price"]
    )


def shop_first_page(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return each search request's result count and first page, sorted by ascending list price."""
    catalog = Catalog.open(spark, data_dir)
    return get_first_pages(
        catalog["shop_requests"], *_load_search_tables(catalog), page_size
    )


def text_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the saleable products matching each search phrase, to identify zero-result searches."""
    catalog = Catalog.open(spark, data_dir)
    return count_hits(catalog["shop_requests"], catalog["products"].filter(IS_SALEABLE))


def category_subtree(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products in each shop category, including all descendant categories."""
    catalog = Catalog.open(spark, data_dir)
    return products_by_category(
        catalog["products"], build_category_closure(catalog["shop_categories"])
    )


def facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products matching each facet value in each category."""
    catalog = Catalog.open(spark, data_dir)
    return count_facets(
        catalog["products"],
        catalog["product_options"],
        build_category_closure(catalog["shop_categories"]),
    )


def category_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct visitors who viewed products in each category's subtree."""
    catalog = Catalog.open(spark, data_dir)
    return estimate_category_reach(
        catalog["shop_requests"],
        catalog["products"],
        build_category_closure(catalog["shop_categories"]),
    )


def _load_search_tables(catalog: Catalog) -> tuple[DataFrame, DataFrame, DataFrame]:
    return catalog["products"], catalog["product_options"], catalog["shop_categories"]
