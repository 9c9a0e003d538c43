"""Maintain and query vendors and supplier prices."""

from pyspark.sql import DataFrame

from shelfwright.functions.basics import bigint, flag, literal
from shelfwright.operators.variants import count_variants
from shelfwright.toolkit.numbering import with_new_ids
from shelfwright.toolkit.relational import aggregate, assign, join_lookup


def create_missing_vendors(
    partners: DataFrame, products: DataFrame, last_id: int
) -> DataFrame:
    """Create a contact for each vendor in ``products`` with no matching partner. ``_n_uses`` is its product count."""
    vendor_counts = aggregate(
        products.filter("vendor_name <> ''").selectExpr("vendor_name AS name"),
        ["name"],
        _n_uses="count(*)",
    )
    missing_vendors = vendor_counts.join(
        partners.selectExpr("name").distinct(), "name", "left_anti"
    )
    return with_new_ids(missing_vendors, "partner_id", ["name"], last_id).selectExpr(
        "partner_id",
        "name",
        "name AS display_name",
        "'contact' AS partner_type",
        "true AS active",
        "_n_uses",
    )


def with_sourcing(
    products: DataFrame, variants: DataFrame, partners: DataFrame
) -> DataFrame:
    """Return the products that have variants and a known vendor, with the columns used for supplier pricing.

    ``partner_id`` is the highest id among partners with the vendor's name. ``n_offers`` is the variant count
    times the number of those partners. Both counts include archived records.
    """
    vendors = aggregate(
        partners.filter("name <> ''").selectExpr("name AS vendor_name", "partner_id"),
        ["vendor_name"],
        partner_id="max(partner_id)",
        n_partners="count(*)",
    )
    joined = join_lookup(products, vendors, "vendor_name", "inner").join(
        count_variants(variants), "product_id"
    )
    return joined.selectExpr("*", "n_variants * n_partners AS n_offers")


def drop_product_prices(
    prices: DataFrame, products: DataFrame, variants: DataFrame
) -> DataFrame:
    """Drop the supplier prices that reference any of ``products`` or their variants."""
    product_ids = products.selectExpr("product_id")
    variant_ids = join_lookup(
        variants, product_ids, "product_id", "left_semi"
    ).selectExpr("variant_id")
    remaining = join_lookup(
        join_lookup(prices, product_ids, "product_id", "left_anti"),
        variant_ids,
        "variant_id",
        "left_anti",
    )
    return remaining.selectExpr(*prices.columns)


def rebuild_supplier_prices(
    prices: DataFrame,
    products: DataFrame,
    variants: DataFrame,
    partners: DataFrame,
    company_id: int | None,
    currency: str | None,
    last_id: int,
) -> DataFrame:
    """Replace all supplier prices of ``products`` with their vendor's current prices.

    A product with a single offer gets one product-level price, its first slot's cost. Other products get one
    price per variant that has a cost, so ``variants`` must include the company's costs (see ``with_costs``).
    ``_origin`` is 'product', 'variant' or 'kept'.
    """
    sourcing = with_sourcing(products, variants, partners).selectExpr(
        "product_id",
        "partner_id",
        "n_offers = 1 AS is_single",
        "cost_1",
        "default_code AS vendor_product_code",
        "mfr_name",
        "mfr_num",
    )
    variant_costs = variants.selectExpr("product_id", "variant_id", "cost", "has_cost")
    offers = join_lookup(variant_costs, sourcing, "product_id", "inner").filter(
        "is_single OR has_cost"
    )
    new_prices = assign(
        with_new_ids(offers, "price_id", ["variant_id"], last_id),
        variant_id="if(is_single, NULL, variant_id)",
        price="if(is_single, cost_1, cost)",
        company_id=bigint(company_id),
        currency=literal(currency),
        sequence_no="1L",
        min_qty="0D",
        delay="1L",
        _origin="if(is_single, 'product', 'variant')",
    ).drop("is_single", "cost_1", "cost", "has_cost")
    retained_prices = drop_product_prices(prices, products, variants).selectExpr(
        "*", "'kept' AS _origin"
    )
    return retained_prices.unionByName(new_prices, allowMissingColumns=True)


def enrich_supplier_prices(
    prices: DataFrame, products: DataFrame, variants: DataFrame, partners: DataFrame
) -> DataFrame:
    """Add ``vendor``, ``catno``, and the variant's SKU and removal flag to supplier prices."""
    enriched = join_lookup(
        prices, partners.selectExpr("partner_id", "name AS vendor"), "partner_id"
    )
    enriched = join_lookup(
        enriched,
        products.selectExpr("product_id", "product_code AS catno"),
        "product_id",
    )
    enriched = join_lookup(
        enriched,
        variants.selectExpr("variant_id", "default_code", "to_remove"),
        "variant_id",
    )
    return assign(enriched, to_remove=flag("to_remove"))


def find_lowest_supplier_prices(
    prices: DataFrame, variants: DataFrame, company_id: int | None, currency: str | None
) -> DataFrame:
    """Return each active variant's lowest single-unit price available to the company, and its vendor count.

    Product-level prices are aggregated to one row per product before the join to variants. This avoids a
    many-to-many fan-out for products with many prices and variants.
    """
    company_filter = f"currency = {literal(currency)} AND (company_id IS NULL OR company_id = {bigint(company_id)})"
    eligible_prices = prices.filter(
        f"price > 0 AND coalesce(min_qty <= 1, true) AND {company_filter}"
    )
    min_price_expr = "min(struct(price, price_id, partner_id))"
    active_variants = variants.filter("active").selectExpr("variant_id", "product_id")
    product_prices = aggregate(
        eligible_prices.filter("variant_id IS NULL"),
        ["product_id", "partner_id"],
        shared=min_price_expr,
    )
    variant_prices = aggregate(
        eligible_prices.filter("variant_id IS NOT NULL"),
        ["variant_id", "partner_id"],
        own=min_price_expr,
    )
    joined = join_lookup(
        join_lookup(variant_prices, active_variants, "variant_id", "inner"),
        product_prices,
        ["product_id", "partner_id"],
    )
    lowest_by_variant = aggregate(
        joined, ["variant_id"], own="min(own)", n_own_only="count_if(shared IS NULL)"
    )
    lowest_by_product = aggregate(
        product_prices, ["product_id"], shared="min(shared)", n_shared="count(*)"
    )
    offers = (
        join_lookup(active_variants, lowest_by_product, "product_id")
        .join(lowest_by_variant, "variant_id", "left")
        .selectExpr(
            "variant_id",
            "least(own, shared) AS best",
            "coalesce(n_shared, 0) + coalesce(n_own_only, 0) AS n_vendors",
        )
    )
    return offers.filter("best IS NOT NULL").selectExpr(
        "variant_id", "best.price_id", "best.partner_id", "best.price", "n_vendors"
    )
