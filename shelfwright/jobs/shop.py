"""Jobs that process shop requests and build page data."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.operators.options import get_selectable_options
from shelfwright.operators.storefront import (
    build_product_listing,
    build_product_pages,
    resolve_requested_prices,
    price_saved_lists,
    build_surcharge_badges,
    with_cart,
)
from shelfwright.sources.catalog import Catalog


def product_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each requested product page: details, selectable options and cart state."""
    catalog = Catalog.open(spark, data_dir)
    return build_product_pages(
        catalog["shop_requests"],
        catalog["products"],
        catalog["product_variants"],
        catalog["product_options"],
        catalog["companies"],
    )


def saved_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price all wishlists and comparison lists. Discounted comparison items get a strikethrough list price."""
    catalog = Catalog.open(spark, data_dir)
    return price_saved_lists(
        catalog["shop_requests"],
        catalog["products"],
        catalog["product_variants"],
        catalog["companies"],
    )


def price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each price request in the requested unit of measure."""
    catalog = Catalog.open(spark, data_dir)
    return resolve_requested_prices(
        catalog["shop_requests"], catalog["products"], catalog["product_variants"]
    )


def cart_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine the visitor's purchase eligibility for each request."""
    catalog = Catalog.open(spark, data_dir)
    requests_with_cart = with_cart(catalog["shop_requests"], catalog["companies"])
    return requests_with_cart.selectExpr(
        "request_id", "can_buy", "cart_quantity"
    ).distinct()


def visible_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the selectable options: those that are active and linked to an active variant."""
    catalog = Catalog.open(spark, data_dir)
    return get_selectable_options(
        catalog["product_options"], catalog["product_variants"]
    )


def price_extra_badge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each option's surcharge or discount in every company's currency."""
    catalog = Catalog.open(spark, data_dir)
    return build_surcharge_badges(catalog["product_options"], catalog["companies"])


def shop_listing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``shop_listing`` with one denormalized record per saleable product."""
    catalog = Catalog.open(spark, data_dir, output_dir)
    listing = build_product_listing(
        catalog["products"], catalog["product_variants"], catalog["product_options"]
    )
    return catalog.publish(shop_listing=listing)["shop_listing"]
