"""Import a feed into the product table only, quarantining invalid rows."""

from shelfwright.operators.entries import build_entries
from shelfwright.operators.feeds import Feed, get_quarantined_rows
from shelfwright.operators.products import (
    ProductRules,
    defer_derivation,
    merge_products,
)
from shelfwright.sources.catalog import Catalog
from shelfwright.toolkit.workspace import materialize


def import_products(
    catalog: Catalog, feed: Feed, rules: ProductRules = ProductRules()
) -> Catalog:
    """Upsert products from a feed. Variants and prices are deferred to the next full import."""
    last_id = catalog.last_ids("product_id")["product_id"]
    entries = materialize(build_entries(feed.rows, rules.fields))
    merged = defer_derivation(
        merge_products(catalog.get("products"), entries, last_id, rules)
    )
    return catalog.publish(
        products=merged.filter("_outcome <> 'rejected'"),
        feed_quarantine=get_quarantined_rows(feed.rows, rules.fields),
    )
