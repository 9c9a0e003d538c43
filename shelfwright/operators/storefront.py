"""Build the datasets for storefront pages.

The request log may contain duplicates, so requests are deduplicated before use.
"""

from pyspark.sql import DataFrame

from shelfwright.functions.prices import effective_price, convert_unit_price
from shelfwright.functions.shop import CAN_BUY, IS_SALEABLE, IS_SAVE_REQUEST, SIZE
from shelfwright.operators.options import get_selectable_options
from shelfwright.operators.slots import deduplicate_slots
from shelfwright.toolkit.relational import aggregate, assign, last_by, join_lookup

# Product details that a page shows only when they are not blank.
DETAIL_COLUMNS = ("mfr_name", "mfr_num", "vendor_name", "product_code")


def with_cart(
    requests: DataFrame, companies: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``can_buy`` to requests and default a null ``cart_quantity`` to 0.

    Only a small, fixed set of companies shares a catalog, so ``companies`` is always broadcast.
    """
    joined = requests.join(
        companies.selectExpr("company_id", "hide_cart_public").hint("broadcast"),
        "company_id",
        how,
    )
    return assign(
        joined, can_buy=CAN_BUY, cart_quantity="coalesce(cart_quantity, 0)"
    ).drop("hide_cart_public")


def get_display_details(products: DataFrame) -> DataFrame:
    """Return the name, list price and details of saleable products, with blank details set to null."""
    detail_exprs = (f"nullif({name}, '') AS {name}" for name in DETAIL_COLUMNS)
    return products.filter(IS_SALEABLE).selectExpr(
        "product_id", "name", "list_price", *detail_exprs
    )


def build_product_pages(
    requests: DataFrame,
    products: DataFrame,
    variants: DataFrame,
    options: DataFrame,
    companies: DataFrame,
) -> DataFrame:
    """Return the details, selectable options and cart state for each page view of a saleable product."""
    views = with_cart(requests.filter("kind = 'product'"), companies)
    distinct_views = views.selectExpr(
        "request_id", "product_id", "can_buy", "cart_quantity"
    ).distinct()
    options_by_product = aggregate(
        get_selectable_options(options, variants),
        ["product_id"],
        option_ids="sort_array(collect_list(option_id))",
    )
    pages = get_display_details(products).join(options_by_product, "product_id", "left")
    return join_lookup(distinct_views, pages, "product_id", "inner").selectExpr(
        "request_id",
        "product_id",
        "name",
        "list_price",
        *DETAIL_COLUMNS,
        "coalesce(option_ids, array()) AS option_ids",
        "can_buy",
        "cart_quantity",
    )


def build_product_listing(
    products: DataFrame, variants: DataFrame, options: DataFrame
) -> DataFrame:
    """Return one row per saleable product, with the price range, SKUs and sizes of its active variants."""
    variant_price = effective_price(product_price="NULL")
    variant_stats = aggregate(
        variants.filter("active"),
        ["product_id"],
        n_variants="count(*)",
        n_priced=f"count({variant_price})",
        lowest=f"min({variant_price})",
        highest=f"max({variant_price})",
        skus="sort_array(collect_set(default_code))",
    )
    sizes = aggregate(
        get_selectable_options(options.filter(f"attribute_name = {SIZE}"), variants),
        ["product_id"],
        sizes="sort_array(collect_set(value_name))",
    )
    fallback_price = "if(n_priced = n_variants, NULL, list_price)"
    joined = (
        products.filter(IS_SALEABLE)
        .join(variant_stats, "product_id", "left")
        .join(sizes, "product_id", "left")
    )
    return joined.selectExpr(
        "product_id",
        "name",
        "coalesce(n_variants, 0) AS n_variants",
        f"least(lowest, {fallback_price}) AS price_from",
        f"greatest(highest, {fallback_price}) AS price_to",
        "coalesce(skus, array()) AS skus",
        "coalesce(sizes, array()) AS sizes",
    )


def price_saved_lists(
    requests: DataFrame, products: DataFrame, variants: DataFrame, companies: DataFrame
) -> DataFrame:
    """Price each wishlist and comparison list item using the visitor's latest request for it."""
    save_requests = with_cart(
        requests.filter(f"{IS_SAVE_REQUEST} AND visitor_id IS NOT NULL"), companies
    )
    keys = ["visitor_id", "kind", "variant_id"]
    order_by = ["requested_at", "request_id"]
    items = last_by(
        save_requests.selectExpr(*keys, *order_by, "offer_price", "can_buy"),
        keys,
        *order_by,
    )
    enriched = _with_variant_and_product(
        items, variants, ["lst_price"], products, ["name", "description_sale"]
    )
    return enriched.selectExpr(
        *keys,
        "name",
        "description_sale",
        "coalesce(offer_price, lst_price) AS price",
        "if(kind = 'compare' AND offer_price < lst_price, lst_price, NULL) AS struck_price",
        "can_buy",
    )


def resolve_requested_prices(
    requests: DataFrame, products: DataFrame, variants: DataFrame
) -> DataFrame:
    """For each price request, return the variant's display price and its selling price in the requested unit."""
    price_requests = (
        requests.filter("kind = 'price'")
        .selectExpr("request_id", "variant_id", "uom AS asked_uom")
        .distinct()
    )
    enriched = _with_variant_and_product(
        price_requests,
        variants,
        ["lst_price", "base_list_price"],
        products,
        ["list_price", "uom"],
    )
    return enriched.selectExpr(
        "request_id",
        "variant_id",
        "lst_price",
        f"{convert_unit_price(effective_price(), 'uom', 'asked_uom')} AS uom_price",
    )


def build_surcharge_badges(options: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each active option's surcharge or discount in each company's currency.

    Only a small, fixed set of companies shares a catalog, so a scalar subquery collects their rates into one array.
    """
    rates = companies.selectExpr(
        "collect_list(struct(company_id, currency, coalesce(currency_rate, 1) AS rate))"
    )
    options_with_rates = assign(
        options.filter("active AND price_extra <> 0"), rates=rates.scalar()
    )
    return options_with_rates.selectExpr(
        "option_id", "price_extra", "inline(rates)"
    ).selectExpr(
        "option_id",
        "company_id",
        "if(price_extra > 0, '+', '-') AS sign",
        "abs(price_extra) * rate AS amount",
        "currency",
    )


def compute_wishlist_impact(
    requests: DataFrame, variants: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return the wishlisted active variants that ``entries`` would drop or reprice, with distinct visitor counts."""
    wishlist_requests = requests.filter("kind = 'wishlist' AND visitor_id IS NOT NULL")
    visitor_counts = aggregate(
        wishlist_requests, ["variant_id"], n_visitors="count(DISTINCT visitor_id)"
    )
    feed_prices = deduplicate_slots(entries).selectExpr(
        "sku AS default_code", "list_price AS new_price", "true AS quoted"
    )
    effects = join_lookup(
        variants.filter("active").join(visitor_counts, "variant_id"),
        feed_prices,
        "default_code",
    ).selectExpr(
        "variant_id",
        """CASE WHEN quoted IS NULL THEN 'dropped'
                WHEN new_price < base_list_price THEN 'cheaper'
                WHEN new_price > base_list_price THEN 'dearer' END AS effect""",
        "base_list_price AS old_price",
        "new_price",
        "n_visitors",
    )
    return effects.filter("effect IS NOT NULL")


def _with_variant_and_product(
    df: DataFrame,
    variants: DataFrame,
    variant_columns: list[str],
    products: DataFrame,
    product_columns: list[str],
) -> DataFrame:
    """Add the given variant and product columns, dropping rows with no matching variant or product."""
    with_variants = join_lookup(
        df,
        variants.selectExpr("variant_id", "product_id", *variant_columns),
        "variant_id",
        "inner",
    )
    return join_lookup(
        with_variants,
        products.selectExpr("product_id", *product_columns),
        "product_id",
        "inner",
    )
